SELECT location_name, window_start, avg_lmp_total AS price, market_date,
    date_trunc('month', market_date)::DATE AS month_start, hour(clock)::INTEGER AS clock_hour,
    isodow(market_date) >= 6 AS is_weekend
FROM dated_hours
WHERE avg_lmp_total IS NOT NULL
