-- raw_rows: appended_rows
SELECT *,
    market_date IN (SELECT market_date FROM staged WHERE load_id = 'new load' AND market_timestamp_utc IS NOT NULL)
        AS refreshed
FROM daily_mart
