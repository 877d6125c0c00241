SELECT market_date, count(*) AS location_count, avg(avg_lmp_total_day) AS mean_daily_lmp,
    max(peak_hourly_lmp_total) AS highest_peak, first(location_name ORDER BY peak_rank) AS highest_peak_location
FROM ranked_days
GROUP BY ALL
