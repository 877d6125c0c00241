WITH RECURSIVE steps AS MATERIALIZED (
    SELECT location_name, window_start, row_number() OVER (PARTITION BY location_name ORDER BY window_start) AS step_no,
        price
    FROM hourly_prices
), levels AS (
    SELECT *, price::DOUBLE AS smoothed FROM steps WHERE step_no = 1
    UNION ALL
    SELECT steps.*, 0.1 * steps.price::DOUBLE + 0.9 * smoothed
    FROM levels
    JOIN steps ON steps.location_name = levels.location_name AND steps.step_no = levels.step_no + 1
)
SELECT * FROM levels
