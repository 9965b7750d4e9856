SELECT * EXCLUDE (ingested_at) FROM weather
