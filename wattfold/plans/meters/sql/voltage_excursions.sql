WITH abnormal AS (
    SELECT meter_id, if(voltage_v < 235.5, 'sag', 'swell') AS kind, ts, voltage_v,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY meter_id, kind ORDER BY ts) AS pause
    FROM meter_telemetry
    WHERE voltage_v NOT BETWEEN 235.5 AND 244.5
), chained AS (
    SELECT *, count(*) FILTER (pause > 15e6) OVER (PARTITION BY meter_id, kind ORDER BY ts) AS chain
    FROM abnormal
), excursions AS (
    SELECT meter_id, kind, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS instants,
           if(kind = 'sag', min(voltage_v), max(voltage_v)) AS extreme_v
    FROM chained
    GROUP BY meter_id, kind, chain
)
SELECT *, EXISTS (
    FROM meter_events
    WHERE meter_events.meter_id = excursions.meter_id AND event_type = 'fault'
      AND ts BETWEEN start_ts - INTERVAL 5 SECOND AND end_ts
) AS has_fault
FROM excursions
WHERE instants >= 3
