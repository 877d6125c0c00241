SELECT *,
    row_number() OVER (PARTITION BY market_date ORDER BY peak_hourly_lmp_total DESC NULLS LAST, location_name)
        AS peak_rank,
    row_number() OVER (PARTITION BY market_date ORDER BY avg_lmp_total_day DESC NULLS LAST, location_name)
        AS average_rank
FROM daily_mart
