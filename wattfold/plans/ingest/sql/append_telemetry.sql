SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) - count(message_id) AS rows_before,
       count(message_id) AS rows_added, count(*) AS rows_after, avg(power_kw) AS avg_power_kw
FROM (FROM meter_telemetry UNION ALL BY NAME FROM {{stream_telemetry}})
GROUP BY ALL
