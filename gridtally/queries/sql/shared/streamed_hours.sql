SELECT location_name, window_start, window_end, avg(lmp_total) AS avg_lmp_total,
    max(lmp_total)::DOUBLE AS max_lmp_total, count(*) AS row_count
FROM price_events
WHERE window_end <= final_watermark
GROUP BY ALL
