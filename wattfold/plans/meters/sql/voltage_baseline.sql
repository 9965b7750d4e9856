WITH RECURSIVE passes(meter_id, passes, total, kept) AS (
    SELECT meter_id, 0, count(*), list(voltage_v)
    FROM meter_telemetry
    WHERE voltage_v IS NOT NULL
    GROUP BY meter_id
    UNION ALL
    SELECT meter_id, passes + 1, total, [v FOR v IN kept IF abs(v - mean) <= reach] AS closer
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    WHERE len(closer) < len(kept)
)
SELECT meter_id, passes AS rounds, len(passes.kept) AS kept, total - len(passes.kept) AS removed,
       list_avg(passes.kept) AS baseline_v, list_stddev_pop(passes.kept) AS spread_v
FROM passes
QUALIFY passes.passes = max(passes.passes) OVER (PARTITION BY meter_id)
