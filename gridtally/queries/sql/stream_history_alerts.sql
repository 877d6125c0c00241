WITH limits AS (
    SELECT location_name, history[(len(history) + 99) // 100] AS low_limit,
        history[(99 * len(history) + 99) // 100] AS high_limit
    FROM (
        SELECT location_name, list(lmp_total ORDER BY lmp_total) AS history
        FROM staged
        WHERE lmp_total IS NOT NULL
        GROUP BY ALL
    )
    WHERE len(history) >= 100
)
SELECT message_id, location_name, event_time, lmp_total, low_limit, high_limit,
    CASE WHEN lmp_total < low_limit THEN 'low' ELSE 'high' END AS direction
FROM price_events
JOIN limits USING (location_name)
WHERE lmp_total NOT BETWEEN low_limit AND high_limit
