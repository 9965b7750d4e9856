-- The rows of all four raw tables.
SELECT 'grid_conditions' AS table_name, region AS entity, ts, ingested_at FROM grid_conditions
UNION ALL SELECT 'weather', city, ts, ingested_at FROM weather
UNION ALL SELECT 'meter_telemetry', meter_id, ts, ingested_at FROM meter_telemetry
UNION ALL SELECT 'meter_events', meter_id, ts, ingested_at FROM meter_events
