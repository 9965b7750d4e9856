SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS instants
FROM (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY meter_id ORDER BY ts DESC) AS session
    FROM {{reading_instants}}
)
GROUP BY meter_id, session
