SELECT market_date, location_name, row_number() OVER (PARTITION BY market_date ORDER BY location_name) AS list_position,
    peak_rank = 1 AS is_default
FROM ranked_days
