WITH ages AS (
    SELECT meter_id, bool_and({{is_newly_stored}}) FILTER (city IS NOT NULL) AS all_readings_new,
           bool_or({{is_newly_stored}}) AS any_new
    FROM (FROM meter_telemetry UNION ALL BY NAME FROM meter_events)
    GROUP BY ALL
)
SELECT mart.*, if(all_readings_new, 'inserted', if(any_new, 'updated', 'kept')) AS outcome
FROM {{fct_meter_health}} AS mart JOIN ages USING (meter_id)
