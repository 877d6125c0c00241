SELECT run_id, input_rows + emit_flush::INTEGER AS expected, coalesce(held, 0) AS delivered,
    coalesce(flushes, 0) AS flush_records,
    CASE
        WHEN emit_flush IS NULL THEN 'unlogged'
        WHEN expected IS NULL THEN 'unknown'
        WHEN delivered < expected THEN 'short'
        WHEN delivered > expected THEN 'excess'
        ELSE 'ok'
    END AS status
FROM replay_runs
FULL JOIN (
    SELECT run_id, count(*) AS held, count(*) FILTER (replay_control = 'watermark_flush') AS flushes
    FROM decoded
    WHERE run_id IS NOT NULL
    GROUP BY ALL
) USING (run_id)
