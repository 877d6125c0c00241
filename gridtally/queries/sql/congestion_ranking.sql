WITH hours AS (
    SELECT month_start, location_name,
        (sign(units) * ((2 * abs(units) + copies) // (2 * copies)))::DECIMAL(38, 0) * 0.000000001 AS congestion
    FROM (
        SELECT date_trunc('month', market_date)::DATE AS month_start, location_name, market_timestamp_utc,
            (sum(congestion_component) * 1000000000)::HUGEINT AS units, count(*) AS copies
        FROM staged
        WHERE location_name IS NOT NULL AND market_timestamp_utc IS NOT NULL AND congestion_component IS NOT NULL
        GROUP BY ALL
    )
)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY sum(abs(congestion)) DESC, location_name))::INTEGER
        AS congestion_rank,
    location_name, sum(abs(congestion)) AS total_abs_congestion, count(*) AS hours_seen,
    count(*) FILTER (congestion > 0) AS hours_positive, count(*) FILTER (congestion < 0) AS hours_negative
FROM hours
GROUP BY month_start, location_name
QUALIFY congestion_rank <= 25
