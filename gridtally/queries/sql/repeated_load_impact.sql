-- raw_rows: all_and_latest_rows
SELECT whole.market_date, substr(whole.location_name, 2) AS location_name,
    whole.source_rows_included - latest.source_rows_included AS surplus_rows,
    whole.avg_lmp_total_day AS avg_all, latest.avg_lmp_total_day AS avg_latest,
    whole.peak_hourly_lmp_total AS peak_all, latest.peak_hourly_lmp_total AS peak_latest
FROM daily_mart whole
JOIN daily_mart latest
    ON latest.market_date = whole.market_date AND latest.location_name = 'L' || substr(whole.location_name, 2)
WHERE surplus_rows > 0
