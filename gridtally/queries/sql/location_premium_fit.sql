WITH RECURSIVE fit AS (
    SELECT 0 AS pass, location_name, market_date, avg_lmp_total_day::DOUBLE AS y, 0::DOUBLE AS premium
    FROM daily_mart
    WHERE y IS NOT NULL
    UNION ALL
    SELECT pass + 1, location_name, market_date, y, avg(y - day_level) OVER (PARTITION BY location_name)
    FROM (SELECT *, avg(y - premium) OVER (PARTITION BY market_date) AS day_level FROM fit WHERE pass < 10)
)
SELECT location_name, count(*) AS days_used, avg(y) AS mean_price, max(premium) AS premium
FROM fit
WHERE pass = 10
GROUP BY ALL
