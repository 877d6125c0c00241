SELECT market_date, location_name,
    (sign(units) * ((2 * abs(units) + weight) // (2 * weight)))::DECIMAL(38, 0) * 0.000000001 AS avg_lmp_total_day,
    peak_hourly_lmp_total, peak_window_start, peak_window_start + INTERVAL 1 HOUR AS peak_window_end,
    hours_included, weight::BIGINT AS source_rows_included
FROM (
    SELECT market_date, location_name, sum((avg_lmp_total * 1000000000)::HUGEINT * row_count) AS units,
        sum(row_count) AS weight, count(*) AS hours_included, max(max_lmp_total) AS peak_hourly_lmp_total,
        first(window_start ORDER BY max_lmp_total DESC NULLS LAST, window_start) AS peak_window_start
    FROM dated_hours
    GROUP BY ALL
)
