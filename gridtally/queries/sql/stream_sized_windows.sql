SELECT location_name, start AS window_start, start + INTERVAL 3 HOUR AS window_end, avg(lmp_total) AS avg_lmp_total,
    max(lmp_total)::DOUBLE AS max_lmp_total, count(*) AS row_count
FROM (SELECT *, time_bucket(INTERVAL 3 HOUR, event_time, TIMESTAMP '1970-01-01') AS start FROM price_events)
WHERE start + INTERVAL 3 HOUR <= final_watermark
GROUP BY ALL
