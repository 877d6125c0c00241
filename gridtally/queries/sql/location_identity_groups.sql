WITH RECURSIVE pairs AS (
    SELECT DISTINCT location_id, location_name FROM landed_prices WHERE location_id <> '' AND location_name <> ''
), reach(location_name, other) AS (
    SELECT DISTINCT location_name, location_name FROM pairs
    UNION
    SELECT reach.location_name, there.location_name
    FROM reach
    JOIN pairs here ON here.location_name = reach.other
    JOIN pairs there USING (location_id)
)
SELECT location_id, location_name, group_name,
    count(DISTINCT location_id) OVER (PARTITION BY group_name) AS group_ids,
    count(DISTINCT location_name) OVER (PARTITION BY group_name) AS group_names
FROM pairs
JOIN (SELECT location_name, min(other) AS group_name FROM reach GROUP BY ALL) USING (location_name)
