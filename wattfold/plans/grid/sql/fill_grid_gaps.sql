WITH measured AS {{bucket_loads}},
axis AS (
    SELECT region, unnest(generate_series(min(bucket), max(bucket), INTERVAL 5 MINUTE)) AS bucket
    FROM measured
    GROUP BY region
), between_two AS (
    SELECT axis.*, a.mw AS from_mw, b.mw AS to_mw, epoch(b.bucket) - epoch(a.bucket) AS gap,
           epoch(axis.bucket) - epoch(a.bucket) AS passed
    FROM axis
    ASOF JOIN measured AS a ON axis.region = a.region AND axis.bucket >= a.bucket
    ASOF JOIN measured AS b ON axis.region = b.region AND axis.bucket <= b.bucket
)
SELECT region, bucket,
       CASE WHEN gap = 0 THEN from_mw
            WHEN gap <= 1200 THEN (from_mw * (gap - passed) + to_mw * passed) / gap END AS load_mw,
       if(gap = 0, 'measured', if(gap <= 1200, 'interpolated', 'missing')) AS source
FROM between_two
