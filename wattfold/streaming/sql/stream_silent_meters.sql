SELECT meter_id, ts AS last_seen, next_ts AS resumed_at,
       (epoch_us(coalesce(next_ts, max(ts) OVER ())) - epoch_us(ts)) / 1e6 AS silent_seconds
FROM {{reading_instants}}
QUALIFY silent_seconds > 60
