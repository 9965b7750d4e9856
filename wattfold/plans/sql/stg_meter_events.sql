SELECT * EXCLUDE (ingested_at) FROM meter_events
