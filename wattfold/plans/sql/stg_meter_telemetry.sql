SELECT * EXCLUDE (ingested_at), time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM meter_telemetry
