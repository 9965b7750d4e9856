WITH net AS (
    SELECT region, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(load_mw - wind_mw - solar_mw) AS mw
    FROM grid_conditions
    WHERE isfinite(load_mw - wind_mw - solar_mw)
    GROUP BY ALL
), ramps AS (
    SELECT net.region, (net.bucket AT TIME ZONE 'UTC')::DATE AS day, net.bucket,
           net.mw AS net_load_mw, round(net.mw - earlier.mw, 3) AS ramp_mw
    FROM net JOIN net AS earlier
        ON net.region = earlier.region AND net.bucket = earlier.bucket + INTERVAL 1 HOUR
)
SELECT region, day,
       row_number() OVER (PARTITION BY region, day ORDER BY ramp_mw DESC, bucket)::INT AS ramp_rank,
       bucket, net_load_mw, ramp_mw
FROM ramps
QUALIFY ramp_rank <= 3
