SELECT meter_id, city, bucket, count(*) AS readings,
       avg(power_kw) AS avg_power_kw, min(power_kw) AS min_power_kw, max(power_kw) AS max_power_kw,
       avg(voltage_v) AS avg_voltage_v, min(voltage_v) AS min_voltage_v, max(voltage_v) AS max_voltage_v
FROM {{stg_meter_telemetry}}
GROUP BY ALL
