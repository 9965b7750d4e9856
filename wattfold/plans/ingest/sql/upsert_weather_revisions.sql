WITH candidates AS (
    FROM {{parse_weather}}
    QUALIFY row_number() OVER (
        PARTITION BY ts, city ORDER BY fetched_at DESC, payload_id DESC, position DESC
    ) = 1
), changes AS (
    SELECT candidates.* EXCLUDE (payload_id, position, fetched_at), fetched_at AS known_at,
           if(weather.ts IS NULL, 'inserted', 'updated') AS outcome
    FROM candidates LEFT JOIN weather USING (ts, city)
    WHERE ingested_at IS NULL OR fetched_at > ingested_at
)
FROM changes
UNION ALL
SELECT *, 'kept' FROM weather ANTI JOIN changes USING (ts, city)
