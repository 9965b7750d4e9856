SELECT region, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(load_mw) AS mw, avg(capacity_mw) AS capacity
FROM grid_conditions
WHERE isfinite(load_mw) AND capacity_mw > 0 AND load_mw / capacity_mw BETWEEN 0 AND 1.5
GROUP BY ALL
