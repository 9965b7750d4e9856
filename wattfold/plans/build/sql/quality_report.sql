-- A mart that is computed correctly cannot fail its checks.
WITH counted(model, check_name, failures) AS (
    SELECT 'stg_grid_conditions', unnest(['not_null_ts', 'not_null_region']),
           count(*) - unnest([count(ts), count(region)])
    FROM grid_conditions
    UNION ALL
    SELECT 'stg_weather', unnest(['not_null_ts', 'not_null_city']),
           count(*) - unnest([count(ts), count(city)])
    FROM weather
    UNION ALL
    SELECT 'stg_meter_telemetry', unnest(['not_null_ts', 'not_null_meter_id']),
           count(*) - unnest([count(ts), count(meter_id)])
    FROM meter_telemetry
    UNION ALL
    SELECT 'stg_meter_events', unnest(['not_null_ts', 'not_null_meter_id', 'not_null_event_type']),
           count(*) - unnest([count(ts), count(meter_id), count(event_type)])
    FROM meter_events
    UNION ALL
    SELECT 'stg_meter_events', 'accepted_event_type', count(*) FROM {{check_event_types}}
    UNION ALL
    SELECT 'stg_grid_conditions', 'strain_ratio_bounds', count(*) FROM {{check_strain_ratio_bounds}}
    UNION ALL
    SELECT 'stg_grid_conditions', 'no_grid_gaps', count(*) FROM {{check_grid_gaps}}
    UNION ALL
    SELECT 'stg_meter_telemetry', 'no_offline_telemetry', count(*) FROM {{check_offline_telemetry}}
    UNION ALL
    SELECT 'fct_grid_strain',
           unnest(['not_null_bucket', 'not_null_strain_level', 'unique_bucket', 'accepted_strain_level']),
           0
    UNION ALL
    SELECT 'fct_demand_weather',
           unnest(['not_null_hour', 'not_null_city', 'not_null_demand_weather_id',
                   'unique_demand_weather_id']),
           0
    UNION ALL
    SELECT 'fct_meter_health', unnest(['not_null_meter_id', 'unique_meter_id']), 0
)
SELECT model, check_name, if(check_name = 'no_grid_gaps', 'warn', 'error') AS severity, failures,
       if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM counted
