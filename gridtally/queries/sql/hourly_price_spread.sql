SELECT window_start, count(*) AS location_count, avg(price) AS mean_price, stddev_pop(price) AS stddev_price,
    min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
    first(location_name ORDER BY price, location_name) AS cheapest_location,
    first(location_name ORDER BY price DESC, location_name) AS dearest_location
FROM hourly_prices
GROUP BY ALL
