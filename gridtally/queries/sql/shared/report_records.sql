-- Every line of every report, split into unquoted fields.
SELECT *, fields[1] = 'D' AND record_number >= 7 AS is_data
FROM (
    SELECT *, [
        CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field[2:], '"$', ''), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record_text, ',((?:"[^"]*"?)*[^,]*)', 1)
    ] AS fields
    FROM (
        SELECT file_id, file_path, fetched_at, unnest(lines) AS record_text,
            generate_subscripts(lines, 1) AS record_number
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
            FROM report_files
            WHERE content <> ''
        )
    )
)
