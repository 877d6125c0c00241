WITH events AS (
    SELECT row_number() OVER (ORDER BY market_timestamp_utc, location_id, location_name, row_seq) AS publish_position,
        * EXCLUDE row_seq
    FROM (SELECT row_seq, coalesce(COLUMNS(* EXCLUDE row_seq), '') FROM normalized_prices)
), flush AS (
    SELECT (SELECT count(*) + 1 FROM events) AS publish_position, 'watermark_flush' AS replay_control,
        strftime(timezone('UTC', instant) + INTERVAL 3605 SECOND, '%Y-%m-%d %H:%M:%S+00:00') AS market_timestamp_utc
    FROM (
        SELECT try_strptime(market_timestamp_utc, '%Y-%m-%d %H:%M:%S%z') AS instant
        FROM events
        WHERE instant IS NOT NULL
        ORDER BY publish_position DESC
        LIMIT 1
    )
)
SELECT publish_position, coalesce(COLUMNS(* EXCLUDE (publish_position, replay_control)), ''), replay_control
FROM (SELECT * FROM events UNION ALL BY NAME SELECT * FROM flush)
