WITH prices AS (
    SELECT location_name, window_start,
        (sign(units) * ((2 * abs(units) + events) // (2 * events)))::DECIMAL(38, 0) * 0.000000001 AS price
    FROM (
        SELECT location_name, window_start, (sum(lmp_total) * 1000000000)::HUGEINT AS units, count(*) AS events
        FROM price_events
        WHERE lmp_total IS NOT NULL AND window_end <= final_watermark
        GROUP BY ALL
    )
)
SELECT own.location_name, window_start, own.price AS location_price, hub.price AS hub_price,
    own.price - hub.price AS basis
FROM prices own
JOIN prices hub USING (window_start)
WHERE hub.location_name = 'HUB.CENTRAL' AND own.location_name <> 'HUB.CENTRAL'
