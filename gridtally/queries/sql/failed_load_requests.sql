SELECT request_id,
    CASE
        WHEN write_disposition NOT IN ('append', 'replace') THEN 'unknown_disposition'
        WHEN place IS NULL THEN 'no_input'
        ELSE coalesce(status, 'unknown_path')
    END AS reason,
    place::INTEGER AS input_position, file_path
FROM load_requests
LEFT JOIN (
    SELECT request_id, unnest(input_paths) AS file_path, generate_subscripts(input_paths, 1) AS place
    FROM load_requests
) USING (request_id)
LEFT JOIN report_verdicts USING (file_path)
WHERE reason <> 'ok'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) = 1
