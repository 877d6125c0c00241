WITH days AS (
    SELECT location_id, market_date, location_name, location_type
    FROM staged
    WHERE market_date IS NOT NULL AND location_id <> '' AND location_name <> '' AND location_type <> ''
    QUALIFY row_number() OVER (
        PARTITION BY location_id, market_date ORDER BY load_id DESC, source_row_number DESC NULLS LAST, row_id DESC
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY market_date)
        - row_number() OVER (PARTITION BY location_id, location_name, location_type ORDER BY market_date) AS run
    FROM days
)
SELECT location_id, min(market_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
    location_name, location_type, count(*) AS days_seen
FROM runs
GROUP BY location_id, location_name, location_type, run
