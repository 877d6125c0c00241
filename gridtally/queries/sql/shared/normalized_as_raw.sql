-- Normalized events in the columns of the raw table, so that they can be typed in the same way.
SELECT * RENAME (lmp_total AS locational_marginal_price, row_seq AS row_id, ingest_run_id AS load_id),
    '' AS source_row_number
FROM normalized_prices
