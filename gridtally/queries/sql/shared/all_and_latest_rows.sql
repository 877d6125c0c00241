-- Every landed row with 'A' before its name, and the last copy of each record again with 'L'.
SELECT * REPLACE ('A' || location_name AS location_name) FROM landed_prices
UNION ALL
SELECT * REPLACE ('L' || location_name AS location_name)
FROM landed_prices
WHERE regexp_full_match(market_date, '\d\d?/\d\d?/\d{4}') AND regexp_full_match(hour_ending, ' *[+-]?\d+ *')
QUALIFY row_number() OVER (
    PARTITION BY try_strptime(market_date, '%m/%d/%Y'), TRY_CAST(hour_ending AS BIGINT), location_id, location_name
    ORDER BY load_id DESC,
        TRY_CAST(regexp_extract(source_row_number, '^ *[+-]?\d+ *$') AS BIGINT) DESC NULLS LAST, row_id DESC
) = 1
