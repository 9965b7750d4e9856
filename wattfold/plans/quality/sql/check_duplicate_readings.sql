SELECT meter_id, ts, count(*) AS copies, count(DISTINCT (city, power_kw, voltage_v)) AS variants
FROM meter_telemetry
GROUP BY ALL
HAVING copies > 1
