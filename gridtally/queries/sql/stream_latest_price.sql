SELECT location_name, event_time, lmp_total::DOUBLE AS lmp_total, message_id,
    count(*) OVER (PARTITION BY location_name) AS priced_events
FROM price_events
WHERE lmp_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY event_time DESC, published_at DESC, message_id DESC) = 1
