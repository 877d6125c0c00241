-- raw_rows: landed_reports
SELECT peak_rank::INTEGER AS peak_rank, * EXCLUDE (peak_rank, average_rank)
FROM ranked_days
WHERE market_date = (SELECT max(market_date) FROM daily_mart) AND peak_rank <= 25
