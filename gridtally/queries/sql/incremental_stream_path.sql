-- raw_rows: report_rows
WITH sent AS (
    SELECT staged.*, if(epoch(fetched_at) < epoch(DATE '2026-03-19'), 1, 2) AS run_no
    FROM staged JOIN report_rows USING (row_id)
    WHERE market_timestamp_utc IS NOT NULL
)
SELECT location_name, market_timestamp_utc AS window_start, market_timestamp_utc + INTERVAL 1 HOUR AS window_end,
    avg(lmp_total) AS avg_lmp_total, max(lmp_total)::DOUBLE AS max_lmp_total, count(*) AS row_count, run_no
FROM sent
WHERE run_no = 1 OR coalesce(market_timestamp_utc > (SELECT max(market_timestamp_utc) FROM sent WHERE run_no = 1), true)
GROUP BY ALL
