SELECT market_date, peak_rank::INTEGER AS peak_rank, location_name, peak_hourly_lmp_total, peak_window_start,
    peak_window_end, hours_included
FROM ranked_days
WHERE peak_rank <= 25
