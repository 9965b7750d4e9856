SELECT region, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(load_mw) AS mw
FROM grid_conditions
WHERE isfinite(load_mw)
GROUP BY ALL
