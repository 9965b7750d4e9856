WITH ages AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, city,
           bool_and({{is_newly_stored}}) FILTER (meter_id IS NOT NULL) AS all_readings_new,
           bool_or({{is_newly_stored}}) AS any_new
    FROM (FROM meter_telemetry UNION ALL BY NAME FROM weather)
    GROUP BY ALL
)
SELECT mart.*, if(all_readings_new, 'inserted', if(any_new, 'updated', 'kept')) AS outcome
FROM {{fct_demand_weather}} AS mart JOIN ages USING (hour, city)
