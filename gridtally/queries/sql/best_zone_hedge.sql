WITH zones AS (SELECT location_name FROM landed_prices WHERE location_type = 'ZONE')
SELECT own.location_name, hedge.location_name AS zone_name, count(*) AS shared_hours,
    corr(own.price, hedge.price) AS correlation, regr_slope(own.price, hedge.price) AS hedge_ratio
FROM (SELECT * FROM hourly_prices ANTI JOIN zones USING (location_name)) own
JOIN (SELECT * FROM hourly_prices SEMI JOIN zones USING (location_name)) hedge USING (window_start)
GROUP BY own.location_name, zone_name
HAVING shared_hours >= 48 AND min(own.price) < max(own.price) AND min(hedge.price) < max(hedge.price)
QUALIFY row_number() OVER (PARTITION BY own.location_name ORDER BY round(correlation, 9) DESC, zone_name) = 1
