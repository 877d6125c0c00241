SELECT row_id, location_name, source_file, lmp_total,
    lmp_total - energy_component - congestion_component - marginal_loss_component AS residual,
    CASE WHEN residual IS NULL THEN 'missing_component' ELSE 'wrong_sum' END AS fault
FROM staged
WHERE lmp_total IS NOT NULL AND (residual IS NULL OR abs(residual) > 0.01)
