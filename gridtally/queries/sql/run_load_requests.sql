WITH listed AS (
    SELECT request_id, unnest(input_paths) AS file_path, generate_subscripts(input_paths, 1) AS place
    FROM load_requests
), successful AS (
    SELECT *
    FROM load_requests
    WHERE coalesce(write_disposition, 'replace') IN ('append', 'replace') AND len(input_paths) > 0
        AND request_id NOT IN (
            SELECT request_id FROM listed LEFT JOIN report_verdicts USING (file_path) WHERE status IS DISTINCT FROM 'ok'
        )
)
SELECT dataset_name, request_id, place::INTEGER AS input_position, source_file, source_row_number, market_date,
    hour_ending, location_id, location_name, location_type, locational_marginal_price, energy_component,
    congestion_component, marginal_loss_component
FROM successful request
JOIN listed USING (request_id)
JOIN report_rows USING (file_path)
WHERE NOT EXISTS (
    SELECT 1
    FROM successful later
    WHERE later.dataset_name = request.dataset_name AND coalesce(later.write_disposition, 'replace') = 'replace'
        AND (later.requested_at, later.request_id) > (request.requested_at, request.request_id)
)
