SELECT request_id, market_date, location_name, window_start, window_end, avg_lmp_total, max_lmp_total, row_count
FROM selections
JOIN dated_hours USING (market_date, location_name)
