WITH all_grid AS {{ingest_grid}},
all_weather AS {{ingest_weather}},
all_readings AS (FROM meter_telemetry UNION ALL BY NAME FROM {{stream_telemetry}}),
all_events AS (FROM meter_events UNION ALL BY NAME FROM {{stream_meter_events}})
SELECT 'grid_conditions' AS table_name, 'loaded' AS status, count(*) FILTER (is_new) AS rows_added,
       count(*) AS row_count
FROM all_grid
UNION ALL SELECT 'weather', 'loaded', count(*) FILTER (is_new), count(*) FROM all_weather
UNION ALL SELECT 'meter_telemetry', 'loaded', count(message_id), count(*) FROM all_readings
UNION ALL SELECT 'meter_events', 'loaded', count(message_id), count(*) FROM all_events
UNION ALL (
    WITH grid_conditions AS (SELECT *, NULL AS ingested_at FROM all_grid),
         weather AS (FROM all_weather),
         meter_telemetry AS (FROM all_readings),
         meter_events AS (FROM all_events)
    SELECT mart, status, NULL, row_count FROM {{build_marts}}
)
