SELECT source_file, count(*) - count(file_id) AS existing_rows, count(file_id) AS appended_rows,
    count(*) AS row_count, count(DISTINCT load_id) AS load_count, count(*) AS distinct_row_ids
FROM appended_rows
GROUP BY ALL
