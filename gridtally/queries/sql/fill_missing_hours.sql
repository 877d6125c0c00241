WITH spans AS (
    SELECT *, lead(price) OVER series - price AS rise,
        date_diff('hour', window_start, lead(window_start) OVER series) AS run
    FROM hourly_prices
    WINDOW series AS (PARTITION BY location_name ORDER BY window_start)
)
SELECT location_name, window_start, price::DOUBLE AS price, false AS is_filled FROM spans
UNION ALL
SELECT location_name, window_start + to_hours(step), price + rise::DOUBLE * step / run, true
FROM (SELECT *, unnest(range(1, run)) AS step FROM spans WHERE run BETWEEN 2 AND 7)
