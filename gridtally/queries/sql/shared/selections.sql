-- Dashboard requests with their defaults filled in.
SELECT request_id, day AS market_date, coalesce(asked.location_name, best.location_name) AS location_name,
    least(greatest(coalesce(top_n, 25), 10), 100) AS top_n
FROM (SELECT *, coalesce(market_date, (SELECT max(market_date) FROM daily_mart)) AS day FROM dashboard_requests) asked
LEFT JOIN ranked_days best ON best.market_date = day AND best.peak_rank = 1
