WITH gaps AS (
    SELECT ceil((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY meter_id ORDER BY ts))) / 1000) AS ms
    FROM (SELECT DISTINCT meter_id, ts FROM meter_telemetry)
), measured AS (
    SELECT coalesce(list(ms ORDER BY ms)[(count(*) + 1) // 2] / 1000, 5) AS interval_seconds
    FROM gaps WHERE ms IS NOT NULL
), kept_readings AS (
    FROM meter_telemetry ANTI JOIN {{check_offline_telemetry}} USING (meter_id, ts)
), at_five_seconds AS (
    WITH meter_telemetry AS (FROM kept_readings) FROM {{fct_meter_health}}
)
SELECT meter_id, interval_seconds, readings_count, last_seen, offline_events_count,
       total_offline_seconds, expected AS expected_readings, readings_count / expected AS reporting_rate
FROM (SELECT *, 1 + (expected_readings - 1) * 5 / interval_seconds AS expected FROM at_five_seconds, measured)
