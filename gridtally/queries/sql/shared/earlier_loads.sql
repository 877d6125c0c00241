-- The landed rows without those loaded on or after 14 March 2026.
SELECT * FROM landed_prices
WHERE NOT (regexp_full_match(load_id, '\d{10}\.\d+') AND load_id >= epoch(DATE '2026-03-14')::BIGINT::VARCHAR)
