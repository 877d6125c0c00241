SELECT * FROM report_rows WHERE file_id IN (SELECT file_id FROM report_verdicts WHERE status = 'ok')
