SELECT down.meter_id, down.ts AS offline_ts, up.ts AS recovered_ts,
       (epoch_us(up.ts) - epoch_us(down.ts)) / 1e6 AS offline_seconds
FROM (SELECT DISTINCT meter_id, ts FROM meter_events WHERE event_type = 'offline') AS down
ASOF LEFT JOIN (FROM meter_events WHERE event_type = 'online') AS up
    ON down.meter_id = up.meter_id AND down.ts < up.ts
