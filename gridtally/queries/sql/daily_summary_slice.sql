SELECT * EXCLUDE (average_rank) FROM ranked_days WHERE market_date = (SELECT max(market_date) FROM daily_mart)
