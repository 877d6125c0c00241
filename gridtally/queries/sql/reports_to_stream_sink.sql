-- raw_rows: report_rows
SELECT location_name, market_timestamp_utc AS window_start, market_timestamp_utc + INTERVAL 1 HOUR AS window_end,
    avg(lmp_total) AS avg_lmp_total, max(lmp_total)::DOUBLE AS max_lmp_total, count(*) AS row_count
FROM staged
WHERE market_timestamp_utc IS NOT NULL
GROUP BY ALL
