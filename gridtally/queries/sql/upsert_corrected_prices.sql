-- raw_rows: appended_rows
WITH winners AS (
    SELECT staged.*, file_id IS NOT NULL AS is_new
    FROM staged
    LEFT JOIN (SELECT row_id, file_id, fetched_at FROM landed_reports) USING (row_id)
    WHERE market_timestamp_utc IS NOT NULL AND location_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY market_date, hour_ending, location_id, is_new
        ORDER BY fetched_at DESC, file_id DESC, load_id DESC, source_row_number DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT market_date, hour_ending, location_id, last(location_name ORDER BY is_new) AS location_name,
    last(lmp_total ORDER BY is_new) AS lmp_total,
    CASE
        WHEN NOT bool_or(is_new) THEN 'kept'
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN count(DISTINCT [lmp_total]) = 1 THEN 'confirmed'
        ELSE 'updated'
    END AS merge_action
FROM winners
GROUP BY ALL
