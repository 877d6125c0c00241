WITH centred AS (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY window_start) AS median_price,
        abs(price - median_price) AS distance
    FROM hourly_prices
)
SELECT location_name, window_start, price, median_price, median_deviation,
    (price - median_price) / median_deviation AS score
FROM (SELECT *, quantile_disc(distance, 0.5) OVER (PARTITION BY window_start) AS median_deviation FROM centred)
WHERE median_deviation > 0 AND distance > 100 AND distance > 10 * median_deviation
