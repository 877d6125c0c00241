WITH failures AS (
    SELECT row_id, 'not_null' AS test_name, name AS column_name
    FROM (
        UNPIVOT (
            SELECT row_id,
                COLUMNS(* EXCLUDE (row_id, energy_component, congestion_component, marginal_loss_component)) IS NULL
            FROM staged
        ) ON COLUMNS(* EXCLUDE row_id)
    )
    WHERE value
    UNION ALL
    SELECT row_id, 'range', 'hour_ending' FROM staged WHERE hour_ending NOT BETWEEN 1 AND 24
)
SELECT row_id, test_name, column_name, load_id, source_file, source_row_number
FROM failures
JOIN landed_prices USING (row_id)
