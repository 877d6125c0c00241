-- raw_rows: appended_rows
SELECT * FROM hourly_mart
