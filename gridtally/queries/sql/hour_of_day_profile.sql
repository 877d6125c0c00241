SELECT location_name, is_weekend, clock_hour, count(*) AS hours_seen, avg(price) AS avg_price, min(price) AS min_price,
    max(price) AS max_price, count(*) FILTER (place = 1) AS days_dearest
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, market_date ORDER BY price DESC, window_start) AS place
    FROM hourly_prices
)
GROUP BY ALL
