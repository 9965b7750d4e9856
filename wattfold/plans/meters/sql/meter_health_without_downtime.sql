WITH sessions AS (
    SELECT meter_id, instants, epoch_us(first_ts) AS low, epoch_us(last_ts) AS high,
           coalesce(sum(greatest(0, least(high, epoch_us(down_to)) - greatest(low, epoch_us(down_from))))
                    FILTER (is_down), 0) AS down
    FROM {{meter_sessions}} LEFT JOIN {{offline_stretches}} USING (meter_id)
    GROUP BY meter_id, instants, first_ts, last_ts
)
SELECT meter_id, sum(instants)::BIGINT AS instants, count(*) AS sessions,
       (max(high) - min(low) - sum(high - low)) / 1e6 AS downtime_seconds,
       sum(down) / 1e6 AS offline_seconds,
       sum(high - low - down) / 5e6 + count(*) AS expected_readings,
       sum(instants) / expected_readings AS reporting_rate
FROM sessions
GROUP BY meter_id
