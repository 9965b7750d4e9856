WITH closed AS (
    SELECT meter_id, count(recovered_ts) AS outages, sum(offline_seconds) AS seconds
    FROM {{pair_outages}}
    GROUP BY ALL
)
SELECT meter_id, count(*) AS readings_count, max(ts) AS last_seen,
       coalesce(min(outages), 0) AS offline_events_count,
       coalesce(min(seconds), 0) AS total_offline_seconds,
       1 + greatest(0, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 - total_offline_seconds) / 5
           AS expected_readings,
       readings_count / expected_readings AS reporting_rate
FROM meter_telemetry LEFT JOIN closed USING (meter_id)
GROUP BY meter_id
