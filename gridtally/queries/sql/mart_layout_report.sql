SELECT model_name, partition_date, partition_field, 'location_name' AS cluster_field, count(*) AS row_count,
    min(location_name) AS first_location, max(location_name) AS last_location
FROM (
    SELECT 'hourly' AS model_name, window_start::DATE AS partition_date, 'window_start' AS partition_field,
        location_name
    FROM hourly_mart
    UNION ALL
    SELECT 'daily', market_date, 'market_date', location_name FROM daily_mart
)
GROUP BY ALL
