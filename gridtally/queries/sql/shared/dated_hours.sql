-- The hourly rows that have a name and an hour, with their time on the market's clock.
SELECT *, timezone('America/New_York', timezone('UTC', window_start)) AS clock, clock::DATE AS market_date
FROM hourly_mart
WHERE location_name IS NOT NULL AND window_start IS NOT NULL
