SELECT *, (SELECT max(event_time) - INTERVAL 5 SECOND FROM decoded) AS final_watermark
FROM decoded
WHERE message_kind = 'price'
