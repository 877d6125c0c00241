WITH nulls AS (
    UNPIVOT (
        SELECT 'staging' AS model_name, count(*) - count(COLUMNS(*))
        FROM (SELECT * EXCLUDE (energy_component, congestion_component, marginal_loss_component) FROM staged)
    )
    ON COLUMNS(* EXCLUDE model_name)
    UNION ALL
    (UNPIVOT (SELECT 'hourly' AS model_name, count(*) - count(COLUMNS(*)) FROM hourly_mart)
    ON COLUMNS(* EXCLUDE model_name))
    UNION ALL
    (UNPIVOT (SELECT 'daily' AS model_name, count(*) - count(COLUMNS(*)) FROM daily_mart)
    ON COLUMNS(* EXCLUDE model_name))
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model_name, 'not_null' AS test_name, name AS column_name, value AS failures FROM nulls
    UNION ALL
    SELECT 'staging', 'accepted_values', 'market_type', count(*) FROM staged WHERE market_type <> 'day-ahead'
    UNION ALL
    SELECT 'staging', 'range', 'hour_ending', count(*) FROM staged WHERE hour_ending NOT BETWEEN 1 AND 24
    UNION ALL
    SELECT 'hourly', 'range', 'row_count', count(*) FROM hourly_mart WHERE row_count < 1
    UNION ALL
    SELECT 'daily', 'range', 'hours_included', count(*) FROM daily_mart WHERE hours_included NOT BETWEEN 1 AND 24
    UNION ALL
    SELECT 'hourly', 'unique_grain', 'window_start', count(*) FILTER (copies > 1)
    FROM (SELECT location_name, window_start, count(*) AS copies FROM hourly_mart GROUP BY ALL)
    UNION ALL
    SELECT 'daily', 'unique_grain', 'market_date', count(*) FILTER (copies > 1)
    FROM (SELECT location_name, market_date, count(*) AS copies FROM daily_mart GROUP BY ALL)
)
