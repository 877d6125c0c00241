WITH streamed AS (
    SELECT timezone('America/New_York', timezone('UTC', event_time))::DATE AS market_date, location_name, window_start,
        lmp_total, true AS is_streamed
    FROM price_events
), landed AS (
    SELECT market_date, location_name, market_timestamp_utc, lmp_total, false
    FROM staged
    WHERE location_name IS NOT NULL AND market_timestamp_utc IS NOT NULL
)
SELECT market_date, location_name, window_start, lmp_total, count(*) FILTER (is_streamed) AS streamed_copies,
    count(*) FILTER (NOT is_streamed) AS landed_copies,
    CASE
        WHEN streamed_copies = 0 THEN 'not_streamed'
        WHEN landed_copies = 0 THEN 'not_landed'
        WHEN streamed_copies > landed_copies THEN 'streamed_more_often'
        ELSE 'landed_more_often'
    END AS cause
FROM (SELECT * FROM streamed UNION ALL SELECT * FROM landed)
WHERE market_date IN (SELECT market_date FROM streamed INTERSECT SELECT market_date FROM landed)
GROUP BY market_date, location_name, window_start, lmp_total
HAVING streamed_copies <> landed_copies
