WITH counted AS (
    SELECT string_split(file_path, '/')[1] AS area, status,
        try_strptime(regexp_extract(file_path, '/WW_DALMP_ISO_(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS day
    FROM report_verdicts
    WHERE day IS NOT NULL
), expected AS (
    SELECT area, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counted))::DATE AS day
    FROM (SELECT DISTINCT area FROM counted)
), missing AS (
    SELECT area, day, count(status) AS files, day - row_number() OVER (PARTITION BY area ORDER BY day)::INTEGER AS run
    FROM expected
    LEFT JOIN counted USING (area, day)
    GROUP BY area, day
    HAVING count(*) FILTER (status = 'ok') = 0
)
SELECT area, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days, sum(files)::BIGINT AS invalid_files
FROM missing
GROUP BY area, run
