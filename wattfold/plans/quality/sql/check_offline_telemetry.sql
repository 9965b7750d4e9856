SELECT ts, meter_id, city, power_kw, voltage_v, bucket
FROM {{stg_meter_telemetry}} JOIN {{pair_outages}} USING (meter_id)
WHERE offline_ts < ts AND (recovered_ts IS NULL OR ts < recovered_ts)
