SELECT file_id, file_path,
    CASE
        WHEN record_count < 6 THEN 'too_short'
        WHEN header[1] <> 'H' THEN 'missing_header'
        WHEN header[2:] <> [
            'Date', 'Hour Ending', 'Location ID', 'Location Name', 'Location Type', 'Locational Marginal Price',
            'Energy Component', 'Congestion Component', 'Marginal Loss Component'
        ] THEN 'wrong_columns'
        WHEN bad_width_records > 0 THEN 'wrong_width'
        ELSE 'ok'
    END AS status,
    record_count, data_records, bad_width_records
FROM (
    SELECT file_id, file_path, count(record_number) AS record_count, count(*) FILTER (is_data) AS data_records,
        count(*) FILTER (is_data AND len(fields) <> 10) AS bad_width_records,
        first(fields) FILTER (record_number = 5) AS header
    FROM report_files
    LEFT JOIN report_records USING (file_id, file_path)
    GROUP BY ALL
)
