SELECT region, min(bucket) AS start_ts, max(bucket) + INTERVAL 5 MINUTE AS end_ts,
       count(*) AS buckets, count(*) FILTER (strain_level = 'CRITICAL') AS critical_buckets,
       max(strain_ratio) AS peak_ratio, first(bucket ORDER BY strain_ratio DESC, bucket) AS peak_bucket
FROM (
    SELECT *, epoch(bucket) / 300 - row_number() OVER (PARTITION BY region ORDER BY bucket) AS episode
    FROM {{region_strain}}
    WHERE strain_level <> 'NORMAL'
)
GROUP BY region, episode
