SELECT location_name, start AS window_start, start + INTERVAL 24 HOUR AS window_end, avg(lmp_total) AS avg_lmp_total,
    max(lmp_total)::DOUBLE AS max_lmp_total, count(*) AS row_count, min(lmp_total)::DOUBLE AS min_lmp_total
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS start FROM price_events)
WHERE start + INTERVAL 24 HOUR <= final_watermark
GROUP BY ALL
