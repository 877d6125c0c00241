-- raw_rows: earlier_loads
WITH all_rows AS (
    SELECT try_strptime(market_date, '%m/%d/%Y')::DATE AS market_date, location_name, count(*) AS rows_before
    FROM landed_prices
    WHERE regexp_full_match(market_date, '\d\d?/\d\d?/\d{4}') AND regexp_full_match(hour_ending, ' *[+-]?\d+ *')
        AND TRY_CAST(hour_ending AS BIGINT) BETWEEN 1 AND 24
    GROUP BY 1, 2
)
SELECT daily_mart.*, rows_before - source_rows_included AS withdrawn_rows
FROM daily_mart JOIN all_rows USING (market_date, location_name)
