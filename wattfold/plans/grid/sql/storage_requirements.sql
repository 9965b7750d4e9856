WITH above AS (
    SELECT region, mw - 0.9 * capacity AS excess,
           epoch(bucket) / 300 - row_number() OVER (PARTITION BY region ORDER BY bucket) AS dispatch
    FROM {{bucket_capacities}}
    WHERE mw / capacity > 0.9
)
SELECT region, count(*) AS dispatches, max(power) AS power_mw, max(energy) AS energy_mwh,
       sum(energy) AS discharged_mwh
FROM (SELECT region, max(excess) AS power, sum(excess) / 12 AS energy FROM above GROUP BY region, dispatch)
GROUP BY region
