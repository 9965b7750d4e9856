SELECT payload_id, place::INT AS position, fetched_at, times[place] AT TIME ZONE 'UTC' AS ts, city,
       try_cast(temperatures[place]::VARCHAR AS DOUBLE) AS temperature_c,
       try_cast(humidities[place]::VARCHAR AS DOUBLE) AS humidity_pct,
       try_cast(wind_speeds[place]::VARCHAR AS DOUBLE) AS wind_speed_kmh
FROM (
    SELECT *, generate_subscripts(times, 1) AS place
    FROM {{inspected_payloads}}
    WHERE status IN ('ok', 'ragged')
)
