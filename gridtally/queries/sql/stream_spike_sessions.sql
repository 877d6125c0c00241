WITH spikes AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY location_name ORDER BY event_time) + INTERVAL 90 MINUTE
        AS opens
    FROM price_events
    WHERE lmp_total >= 100
)
SELECT location_name, min(event_time) AS first_spike, max(event_time) AS last_spike, count(*) AS spike_events,
    max(lmp_total)::DOUBLE AS max_lmp_total
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_name ORDER BY event_time) AS spell FROM spikes)
GROUP BY location_name, spell, final_watermark
HAVING last_spike + INTERVAL 90 MINUTE <= final_watermark
