SELECT 'raw' AS layer, count(*) AS row_count, count(*) AS source_rows FROM landed_prices
UNION ALL
SELECT 'staging', count(*), count(*) FROM staged
UNION ALL
SELECT 'hourly', count(*), coalesce(sum(row_count), 0)::BIGINT FROM hourly_mart
UNION ALL
SELECT 'daily', count(*), coalesce(sum(source_rows_included), 0)::BIGINT FROM daily_mart
UNION ALL
SELECT 'stream', count(*), coalesce(sum(row_count), 0)::BIGINT FROM streamed_hours
