WITH spans AS (
    SELECT meter_id, epoch_us(down_from) AS low,
           epoch_us(coalesce(down_to, (SELECT max(ts) FROM meter_events))) AS high
    FROM {{offline_stretches}}
), days AS (
    SELECT *, unnest(generate_series(low - low % 86400000000, high, 86400000000)) AS midnight FROM spans
)
SELECT meter_id, make_timestamp(midnight)::DATE AS day,
       sum(least(high, midnight + 86400000000) - greatest(low, midnight)) / 1e6 AS offline_seconds,
       1 - offline_seconds / 86400 AS availability
FROM days
GROUP BY meter_id, midnight
HAVING offline_seconds > 0
