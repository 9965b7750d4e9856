SELECT region, time_bucket(INTERVAL 1 HOUR, ts) AS hour, avg(load_mw) AS mw
FROM grid_conditions
WHERE isfinite(load_mw)
GROUP BY ALL
