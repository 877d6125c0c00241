SELECT load_id, source_file, count(*) AS row_count, count(*) FILTER (market_timestamp_utc IS NULL) AS bad_time_rows,
    count(*) FILTER (lmp_total IS NULL) AS bad_price_rows, min(source_row_number) AS first_row,
    max(source_row_number) AS last_row, min(market_timestamp_utc) AS first_hour,
    CASE WHEN regexp_full_match(load_id, '\d{10}\.\d+') THEN make_timestamp(load_id[:10]::BIGINT * 1000000) END
        AS loaded_at,
    loaded_at > first_hour AS is_late
FROM staged
GROUP BY load_id, source_file
