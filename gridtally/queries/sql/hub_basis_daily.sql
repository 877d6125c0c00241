SELECT market_date, location_name, count(*) AS hours_compared, count(*) FILTER (price > hub_price) AS hours_above,
    avg(price - hub_price) AS avg_basis, min(price - hub_price) AS min_basis, max(price - hub_price) AS max_basis
FROM hourly_prices
JOIN (SELECT window_start, price AS hub_price FROM hourly_prices WHERE location_name = 'HUB.CENTRAL')
    USING (window_start)
WHERE location_name <> 'HUB.CENTRAL'
GROUP BY ALL
