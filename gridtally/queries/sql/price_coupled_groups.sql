WITH RECURSIVE curves AS (
    SELECT location_name, market_date, list(price ORDER BY window_start) AS curve FROM hourly_prices GROUP BY ALL
), links AS (
    SELECT here.location_name, there.location_name AS other, market_date
    FROM curves here
    JOIN curves there USING (market_date, curve)
    WHERE len(curve) = 24 AND here.location_name <> there.location_name
), reach(location_name, other) AS (
    SELECT DISTINCT location_name, location_name FROM curves
    UNION
    SELECT reach.location_name, links.other FROM reach JOIN links ON links.location_name = reach.other
)
SELECT location_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
    (SELECT count(DISTINCT market_date) FROM links WHERE links.location_name = named.location_name) AS linked_days
FROM (SELECT location_name, min(other) AS group_name FROM reach GROUP BY ALL) named
