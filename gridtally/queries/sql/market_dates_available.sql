SELECT market_date, (row_number() OVER (ORDER BY market_date DESC))::INTEGER AS date_rank, date_rank = 1 AS is_default
FROM (SELECT DISTINCT market_date FROM daily_mart)
