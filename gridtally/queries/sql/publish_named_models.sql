-- raw_rows: appended_rows
SELECT if(market_timestamp_utc IS NULL, NULL, market_date) AS market_date, count(*) AS staging_rows,
    count(DISTINCT (location_name, market_timestamp_utc)) FILTER (load_id <> 'new load') AS hourly_rows,
    count(DISTINCT location_name) FILTER (load_id <> 'new load' AND market_timestamp_utc IS NOT NULL) AS daily_rows,
    count(*) FILTER (load_id <> 'new load') AS hourly_source_rows, bool_or(load_id = 'new load') AS is_stale
FROM staged
GROUP BY 1
