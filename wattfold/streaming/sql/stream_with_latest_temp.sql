SELECT ts, meter_id, city, power_kw, voltage_v, coalesce(latest_temp_c, 30) AS temp_c,
       latest_temp_c IS NULL AS is_default
FROM meter_telemetry LEFT JOIN {{latest_weather}} USING (city)
