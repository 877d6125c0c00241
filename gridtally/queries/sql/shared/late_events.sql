SELECT message_id, topic_partition, location_name, event_time, window_end,
    max(event_time) OVER (
        PARTITION BY topic_partition ORDER BY message_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 5 SECOND AS watermark_at_arrival
FROM decoded
QUALIFY message_kind = 'price' AND window_end <= watermark_at_arrival
