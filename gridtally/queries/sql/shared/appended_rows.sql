-- The raw table after the valid reports were appended. Only new rows have a file_id.
SELECT * FROM landed_prices
UNION ALL BY NAME
SELECT * FROM landed_reports
