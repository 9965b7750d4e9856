SELECT ts::DATE AS day, city,
       count(*) FILTER (NOT is_old) AS raw_readings,
       count(DISTINCT (meter_id, time_bucket(INTERVAL 5 MINUTE, ts))) FILTER (is_old) AS archive_rows,
       count(*) FILTER (is_old) AS archived_readings,
       avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw, avg(voltage_v) AS avg_voltage_v
FROM (SELECT *, ts < TIMESTAMPTZ '2025-11-04 00:00:00Z' AS is_old FROM meter_telemetry)
GROUP BY ALL
