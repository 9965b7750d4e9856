WITH latest AS (
    SELECT meter_id, ts AS last_seen, city, power_kw, voltage_v
    FROM meter_telemetry
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY ts DESC, power_kw DESC, voltage_v DESC NULLS LAST, city DESC
    ) = 1
), states AS (
    SELECT meter_id,
           last(event_type ORDER BY ts, event_type = 'offline')
               FILTER (event_type IN ('online', 'offline')) AS last_switch,
           max(ts) FILTER (event_type IN ('online', 'offline')) AS state_ts,
           max(ts) FILTER (event_type = 'fault') AS last_fault_ts
    FROM meter_events
    GROUP BY meter_id
)
SELECT meter_id, last_seen, city, power_kw, voltage_v, coalesce(last_switch, 'online') AS state,
       state_ts, last_fault_ts
FROM latest FULL JOIN states USING (meter_id)
