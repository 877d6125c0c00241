-- raw_rows: normalized_as_raw
SELECT row_seq, 'market_type' AS check_name, market_type AS found_value
FROM normalized_prices
WHERE market_type <> 'day-ahead'
UNION ALL
SELECT row_seq, 'hour_ending', event.hour_ending
FROM normalized_prices event
JOIN staged ON row_id = row_seq
WHERE coalesce(staged.hour_ending, 0) NOT BETWEEN 1 AND 24
UNION ALL
SELECT row_seq, 'market_timestamp_utc', event.market_timestamp_utc
FROM normalized_prices event
JOIN staged ON row_id = row_seq
WHERE coalesce(event.market_timestamp_utc, '') <> strftime(staged.market_timestamp_utc, '%Y-%m-%d %H:%M:%S+00:00')
