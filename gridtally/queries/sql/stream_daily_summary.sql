WITH hours AS (
    SELECT location_name, window_start, avg(lmp_total) AS mean, max(lmp_total) AS highest, count(*) AS events
    FROM price_events
    GROUP BY ALL
)
SELECT timezone('America/New_York', timezone('UTC', window_start))::DATE AS market_date, location_name,
    sum(mean * events) / sum(events) AS avg_lmp_total_day, max(highest)::DOUBLE AS peak_hourly_lmp_total,
    first(window_start ORDER BY highest DESC NULLS LAST, window_start) AS peak_window_start,
    peak_window_start + INTERVAL 1 HOUR AS peak_window_end, count(*) AS hours_included,
    sum(events)::BIGINT AS source_rows_included
FROM hours
GROUP BY market_date, location_name
