SELECT * EXCLUDE (ingested_at), false AS is_new FROM grid_conditions
UNION ALL
SELECT * EXCLUDE (fetched_at, pull_id), true
FROM {{grid_offers}} ANTI JOIN grid_conditions USING (ts, region)
QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY fetched_at, pull_id) = 1
