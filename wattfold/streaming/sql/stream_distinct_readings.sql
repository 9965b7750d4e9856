SELECT DISTINCT * EXCLUDE (ingested_at) FROM meter_telemetry
