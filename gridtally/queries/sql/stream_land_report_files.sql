-- raw_rows: landed_reports
SELECT file_path, count(*) AS landed_rows, min(source_row_number) AS first_row, max(source_row_number) AS last_row,
    sum(lmp_total) AS price_sum
FROM staged
JOIN (SELECT row_id, file_path FROM landed_reports) USING (row_id)
GROUP BY ALL
