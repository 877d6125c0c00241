-- Topic messages with their fields, event time and kind.
SELECT *,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN replay_control = 'watermark_flush' THEN 'flush'
        WHEN location_name IS NULL THEN 'no_name'
        ELSE 'price'
    END AS message_kind,
    date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
FROM (
    SELECT *, body ->> 'location_id' AS location_id, body ->> 'location_name' AS location_name,
        body ->> 'replay_control' AS replay_control,
        try_strptime(
            regexp_extract(body ->> 'market_timestamp_utc', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S'
        ) AS event_time,
        CASE WHEN regexp_full_match(body ->> 'lmp_total', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(body ->> 'lmp_total' AS DECIMAL(38, 9)) END AS lmp_total
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
        FROM price_messages
    )
)
