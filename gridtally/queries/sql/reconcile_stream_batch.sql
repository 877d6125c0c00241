SELECT location_name, window_start,
    CASE
        WHEN batch.row_count IS NULL THEN 'stream_only'
        WHEN stream.row_count IS NULL THEN 'batch_only'
        WHEN stream.row_count = batch.row_count AND (
            stream.max_lmp_total IS NULL AND batch.max_lmp_total IS NULL
            OR abs(stream.avg_lmp_total - batch.avg_lmp_total) <= 1e-6
            AND abs(stream.max_lmp_total - batch.max_lmp_total) <= 1e-6
        ) THEN 'match'
        ELSE 'mismatch'
    END AS status,
    stream.avg_lmp_total AS stream_avg, stream.max_lmp_total AS stream_max, stream.row_count AS stream_rows,
    batch.avg_lmp_total AS batch_avg, batch.max_lmp_total AS batch_max, batch.row_count AS batch_rows
FROM streamed_hours stream
FULL JOIN dated_hours batch USING (location_name, window_start)
