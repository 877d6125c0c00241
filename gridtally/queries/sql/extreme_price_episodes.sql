WITH extremes AS (
    SELECT *, CASE WHEN price < 0 THEN 'negative' ELSE 'spike' END AS episode_kind,
        window_start - to_hours(row_number() OVER (PARTITION BY location_name, price < 0 ORDER BY window_start)) AS run
    FROM hourly_prices
    WHERE price >= 100 OR price < 0
)
SELECT location_name, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 HOUR AS episode_end,
    episode_kind, count(*) AS episode_hours, avg(price) AS avg_price,
    first(price ORDER BY abs(price) DESC) AS extreme_price
FROM extremes
GROUP BY location_name, episode_kind, run
