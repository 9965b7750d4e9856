WITH kept_grid AS (
    FROM grid_conditions ANTI JOIN {{check_strain_ratio_bounds}} USING (ts, region)
), kept_readings AS (
    FROM meter_telemetry ANTI JOIN {{check_offline_telemetry}} USING (meter_id, ts)
), kept_events AS (
    FROM meter_events ANTI JOIN {{check_event_types}} USING (event_type)
)
SELECT 'weather' AS table_name, count(*) AS rows_kept, 0::BIGINT AS rows_quarantined FROM weather
UNION ALL
SELECT 'grid_conditions', count(*), (SELECT count(*) FROM grid_conditions) - count(*) FROM kept_grid
UNION ALL
SELECT 'meter_telemetry', count(*), (SELECT count(*) FROM meter_telemetry) - count(*) FROM kept_readings
UNION ALL
SELECT 'meter_events', count(*), (SELECT count(*) FROM meter_events) - count(*) FROM kept_events
UNION ALL (
    WITH grid_conditions AS (FROM kept_grid), meter_telemetry AS (FROM kept_readings)
    SELECT mart, size, 0 FROM {{mart_sizes}}
)
