WITH states AS (
    SELECT ts, max((event_type = 'offline')::INT) AS down,
           down - lag(down, 1, 0) OVER (PARTITION BY meter_id ORDER BY ts) AS change
    FROM meter_events
    WHERE event_type IN ('online', 'offline')
    GROUP BY meter_id, ts
), axis AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, min(ts)), max(ts), INTERVAL 5 MINUTE))
        AS bucket
    FROM meter_events
)
SELECT bucket, count(*) FILTER (change = 1) AS went_offline, count(*) FILTER (change = -1) AS came_online,
       sum(went_offline - came_online) OVER (ORDER BY bucket)::BIGINT AS offline_meters
FROM axis LEFT JOIN states ON bucket = time_bucket(INTERVAL 5 MINUTE, ts)
GROUP BY bucket
