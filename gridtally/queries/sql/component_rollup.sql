SELECT ['month_type', 'month', 'type', 'all'][grouping(month_start, location_type) + 1] AS grain, month_start,
    location_type, count(*) AS row_count, avg(lmp_total) AS avg_price, avg(energy_component) AS avg_energy,
    avg(congestion_component) AS avg_congestion, avg(marginal_loss_component) AS avg_loss
FROM (
    SELECT *, date_trunc('month', market_date)::DATE AS month_start
    FROM staged
    WHERE COLUMNS('market_timestamp_utc|lmp_total|_component$') IS NOT NULL
)
GROUP BY CUBE (month_start, location_type)
HAVING count(*) > 0
