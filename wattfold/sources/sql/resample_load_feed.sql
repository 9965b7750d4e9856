WITH bins AS (
    SELECT pull_id, time_bucket(INTERVAL 5 MINUTE, ts) AS ts,
           count(*) FILTER (isfinite(load_mw)) AS samples,
           avg(load_mw) FILTER (isfinite(load_mw)) AS load_mw
    FROM load_feed
    WHERE ts IS NOT NULL
    GROUP BY ALL
), axis AS (
    SELECT pull_id, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts
    FROM bins
    GROUP BY pull_id
)
SELECT pull_id, ts, coalesce(samples, 0) AS samples, load_mw
FROM axis LEFT JOIN bins USING (pull_id, ts)
