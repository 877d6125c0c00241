-- Raw rows with their types. Whatever is unreadable is null.
WITH typed AS (
    SELECT
        CASE WHEN regexp_full_match(market_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(market_date, '%m/%d/%Y')::DATE END AS market_date,
        CASE WHEN regexp_full_match(COLUMNS('hour_ending|source_row_number'), ' *[+-]?\d+ *')
            THEN TRY_CAST(COLUMNS('hour_ending|source_row_number') AS BIGINT) END,
        CASE WHEN regexp_full_match(COLUMNS('_price$|_component$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(COLUMNS('_price$|_component$') AS DECIMAL(38, 9)) END,
        location_id, location_name, location_type, source_file, load_id, row_id
    FROM raw_rows
)
SELECT market_date, hour_ending,
    CASE WHEN hour_ending BETWEEN 1 AND 24 THEN
        -- Clocks change at 02:00, so counting the first hours from midnight picks the earlier autumn 01:00.
        CASE WHEN hour_ending <= 2
            THEN timezone('UTC', timezone('America/New_York', market_date::TIMESTAMP)) + to_hours(hour_ending - 1)
            ELSE timezone('UTC', timezone('America/New_York', market_date + to_hours(hour_ending - 1)))
        END
    END AS market_timestamp_utc,
    'day-ahead' AS market_type, location_id, location_name, location_type,
    locational_marginal_price AS lmp_total, energy_component, congestion_component, marginal_loss_component,
    source_file, source_row_number, load_id, row_id
FROM typed
