SELECT day, region, bucket AS peak_bucket, system_mw, mw AS load_mw, mw / nullif(system_mw, 0) AS share
FROM (
    SELECT *, (bucket AT TIME ZONE 'America/Chicago')::DATE AS day,
           round(sum(mw) OVER (PARTITION BY bucket), 6) AS system_mw
    FROM {{bucket_loads}}
)
QUALIFY rank() OVER (PARTITION BY day ORDER BY system_mw DESC, bucket) = 1
