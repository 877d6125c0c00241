SELECT location_name, window_start, window_end, avg_lmp_total, max_lmp_total, row_count
FROM dated_hours
JOIN ranked_days USING (market_date, location_name)
WHERE market_date = (SELECT max(market_date) FROM daily_mart) AND peak_rank = 1
