SELECT *, lag(ts) OVER in_order AS prev_ts
FROM (SELECT DISTINCT meter_id, ts, event_type FROM meter_events WHERE event_type IN ('online', 'offline'))
WINDOW in_order AS (PARTITION BY meter_id ORDER BY ts, event_type = 'offline')
QUALIFY event_type = lag(event_type, 1, 'online') OVER in_order
