SELECT * EXCLUDE (ingested_at)
FROM grid_conditions
QUALIFY ts >= max(ts) OVER (PARTITION BY region) - INTERVAL 24 HOUR
