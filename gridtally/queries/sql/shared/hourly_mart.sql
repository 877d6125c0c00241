-- Means are rounded half away from zero in whole billionths, because decimal division gives a double.
SELECT location_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    (sign(units) * ((2 * abs(units) + priced) // (2 * nullif(priced, 0))))::DECIMAL(38, 0) * 0.000000001
        AS avg_lmp_total,
    max_lmp_total, row_count
FROM (
    SELECT location_name, market_timestamp_utc AS window_start, (sum(lmp_total) * 1000000000)::HUGEINT AS units,
        count(lmp_total) AS priced, max(lmp_total) AS max_lmp_total, count(*) AS row_count
    FROM staged
    GROUP BY ALL
)
