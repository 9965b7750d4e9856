-- From each instant that leaves a meter offline to its next switch, null if there is none.
FROM (
    SELECT meter_id, ts AS down_from, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS down_to,
           bool_or(event_type = 'offline') AS is_down
    FROM meter_events
    WHERE event_type IN ('online', 'offline')
    GROUP BY meter_id, ts
)
WHERE is_down
