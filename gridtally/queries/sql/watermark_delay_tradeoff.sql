WITH arrivals AS (
    SELECT window_end,
        max(event_time) OVER (
            PARTITION BY topic_partition ORDER BY message_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM decoded
    QUALIFY message_kind = 'price'
)
SELECT delay_seconds, count(*) FILTER (window_end <= latest_before - to_seconds(delay_seconds)) AS dropped_events,
    count(window_end) AS price_events, dropped_events / nullif(count(window_end), 0) AS dropped_share
FROM (SELECT unnest([5, 3600, 7200, 10800, 21600, 43200, 86400]) AS delay_seconds)
LEFT JOIN arrivals ON true
GROUP BY delay_seconds
