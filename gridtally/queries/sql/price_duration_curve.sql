WITH ranked AS (
    SELECT month_start, price, row_number() OVER (PARTITION BY month_start ORDER BY price) AS place FROM hourly_prices
), wanted AS (
    SELECT *, greatest((pct * price_count + 99) // 100, 1) AS place
    FROM (
        SELECT *, unnest(range(101))::INTEGER AS pct
        FROM (SELECT month_start, count(*) AS price_count FROM hourly_prices GROUP BY ALL)
    )
)
SELECT month_start, pct, price, price_count FROM wanted JOIN ranked USING (month_start, place)
