WITH priced AS (
    SELECT location_name, market_date, avg_lmp_total_day AS mean FROM daily_mart WHERE mean IS NOT NULL
)
SELECT today.location_name, today.market_date, today.mean AS avg_lmp_total_day,
    today.mean - max(past.mean) FILTER (past.market_date = today.market_date - 1) AS day_change,
    count(*) AS days_in_window, avg(past.mean) AS avg_7d, stddev_samp(past.mean) AS stddev_7d
FROM priced today
JOIN priced past
    ON past.location_name = today.location_name AND today.market_date - past.market_date BETWEEN 0 AND 6
GROUP BY today.location_name, today.market_date, today.mean
