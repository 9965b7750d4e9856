SELECT event_type, count(*) AS row_count
FROM meter_events
WHERE event_type NOT IN ('online', 'offline', 'fault')
GROUP BY ALL
