WITH days AS (
    SELECT market_date, location_name, count(*) AS hours_included, count(avg_lmp_total) AS priced_hours,
        coalesce(list(window_start) FILTER (avg_lmp_total IS NOT NULL), []) AS priced,
        range(
            timezone('UTC', timezone('America/New_York', market_date::TIMESTAMP)),
            timezone('UTC', timezone('America/New_York', (market_date + 1)::TIMESTAMP)),
            INTERVAL 1 HOUR
        ) AS expected
    FROM dated_hours
    GROUP BY market_date, location_name
)
SELECT market_date, location_name, len(expected)::INTEGER AS expected_hours, hours_included, priced_hours,
    list_min([start FOR start IN expected IF NOT list_contains(priced, start)]) AS first_unpriced_hour
FROM days
WHERE priced_hours < len(expected)
