SELECT * EXCLUDE (ingested_at), false AS is_new FROM weather
UNION ALL
SELECT * EXCLUDE (payload_id, position, fetched_at), true
FROM {{parse_weather}} ANTI JOIN weather USING (ts, city)
QUALIFY row_number() OVER (PARTITION BY ts, city ORDER BY fetched_at, payload_id, position) = 1
