WITH versions AS (
    SELECT *, row_number() OVER landing AS place
    FROM staged
    WHERE market_timestamp_utc IS NOT NULL AND location_id <> ''
    WINDOW landing AS (
        PARTITION BY market_date, hour_ending, location_id ORDER BY load_id, source_row_number NULLS FIRST, row_id
    )
    QUALIFY place = 1 OR lmp_total IS DISTINCT FROM lag(lmp_total) OVER landing
)
SELECT market_date, hour_ending, location_id, (row_number() OVER history)::INTEGER AS version_no, lmp_total,
    lmp_total - lag(lmp_total) OVER history AS price_change, load_id AS from_load, lead(load_id) OVER history AS to_load
FROM versions
WINDOW history AS (PARTITION BY market_date, hour_ending, location_id ORDER BY place)
QUALIFY count(*) OVER (PARTITION BY market_date, hour_ending, location_id) > 1
