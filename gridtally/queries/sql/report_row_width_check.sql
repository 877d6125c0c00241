SELECT file_path, record_number AS source_row_number, (len(fields) - 1)::INTEGER AS value_count, record_text
FROM report_records
WHERE is_data AND len(fields) <> 10
