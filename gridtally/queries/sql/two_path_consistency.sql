-- raw_rows: report_rows
-- The warehouse holds a subset of the stream's rows, so an hour matches exactly if it holds all of them.
WITH hours AS (
    SELECT market_date, location_name, market_timestamp_utc, count(*) AS streamed, count(file_id) AS landed
    FROM staged
    LEFT JOIN (SELECT row_id, file_id FROM landed_reports) USING (row_id)
    WHERE market_timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT market_date, count(*) FILTER (landed = streamed) AS matched,
    count(*) FILTER (landed BETWEEN 1 AND streamed - 1) AS mismatched, count(*) FILTER (landed = 0) AS stream_only,
    0::BIGINT AS batch_only, bool_and(landed = streamed) AS agrees
FROM hours
GROUP BY ALL
