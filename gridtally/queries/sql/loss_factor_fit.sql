SELECT location_name, count(*) AS rows_used, regr_slope(loss, energy) AS loss_factor,
    regr_intercept(loss, energy) AS intercept,
    CASE WHEN count(DISTINCT loss) > 1 THEN regr_r2(loss, energy) END AS r_squared
FROM (SELECT location_name, energy_component AS energy, marginal_loss_component AS loss FROM staged)
WHERE location_name IS NOT NULL AND energy IS NOT NULL AND loss IS NOT NULL
GROUP BY ALL
HAVING rows_used >= 24 AND count(DISTINCT energy) > 1
