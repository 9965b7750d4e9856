SELECT 'fct_grid_strain' AS mart, count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS size
FROM grid_conditions
UNION ALL
SELECT 'fct_demand_weather', count(DISTINCT (time_bucket(INTERVAL 1 HOUR, ts), city))
FROM meter_telemetry
UNION ALL
SELECT 'fct_meter_health', count(DISTINCT meter_id) FROM meter_telemetry
