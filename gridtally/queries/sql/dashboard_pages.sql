WITH pages AS (
    SELECT market_date, count(*) AS locations, avg(avg_lmp_total_day) AS mean_daily_lmp,
        max(peak_hourly_lmp_total) AS highest_peak, list(location_name ORDER BY peak_rank) AS by_peak,
        list(location_name ORDER BY average_rank) AS by_average
    FROM ranked_days
    GROUP BY ALL
)
SELECT request_id, market_date, coalesce(locations, 0) AS location_count, mean_daily_lmp, highest_peak,
    coalesce(by_peak[:top_n], []) AS top_by_peak, coalesce(by_average[:top_n], []) AS top_by_average,
    location_name AS selected_location, coalesce(hours_included, 0) AS series_hours
FROM selections
LEFT JOIN pages USING (market_date)
LEFT JOIN daily_mart USING (market_date, location_name)
