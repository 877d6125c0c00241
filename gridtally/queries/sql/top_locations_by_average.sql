SELECT market_date, average_rank::INTEGER AS average_rank, location_name, avg_lmp_total_day, source_rows_included,
    hours_included
FROM ranked_days
WHERE average_rank <= 25
