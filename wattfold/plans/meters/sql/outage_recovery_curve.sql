WITH lengths AS (
    SELECT recovered_ts,
           (epoch_us(coalesce(recovered_ts, (SELECT max(ts) FROM meter_events)))
            - epoch_us(offline_ts) + 999999) // 1000000 AS after_seconds
    FROM {{pair_outages}}
), risks AS (
    SELECT after_seconds, sum(count(*)) OVER (ORDER BY after_seconds DESC)::BIGINT AS at_risk,
           count(recovered_ts) AS recovered
    FROM lengths
    GROUP BY after_seconds
)
SELECT *, product(1 - recovered / at_risk) OVER (ORDER BY after_seconds) AS still_offline
FROM risks
WHERE recovered > 0
