SELECT readings.* EXCLUDE (ingested_at), coalesce(is_down, false) AS while_offline, switches.ts AS state_ts
FROM meter_telemetry AS readings
ASOF LEFT JOIN (
    SELECT meter_id, ts, bool_or(event_type = 'offline') AS is_down
    FROM meter_events
    WHERE event_type IN ('online', 'offline')
    GROUP BY ALL
) AS switches ON readings.meter_id = switches.meter_id AND readings.ts >= switches.ts
