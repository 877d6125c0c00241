-- The data records of all reports, valid or not, in the columns of the raw table.
SELECT file_id, file_path, fetched_at, fields[2] AS market_date, fields[3] AS hour_ending, fields[4] AS location_id,
    coalesce(fields[5], '') AS location_name, fields[6] AS location_type, fields[7] AS locational_marginal_price,
    fields[8] AS energy_component, fields[9] AS congestion_component, fields[10] AS marginal_loss_component,
    string_split(file_path, '/')[-1] AS source_file, record_number::VARCHAR AS source_row_number,
    'new load' AS load_id, file_id || ' ' || record_number AS row_id
FROM report_records
WHERE is_data
