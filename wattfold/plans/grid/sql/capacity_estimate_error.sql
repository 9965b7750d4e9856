SELECT region, (bucket AT TIME ZONE 'America/Chicago')::DATE AS day, 1.15 * max(mw) AS estimated_mw,
       avg(capacity) AS stored_mw, (estimated_mw - stored_mw) / stored_mw AS relative_error,
       count(*) FILTER (mw / capacity >= 0.9) AS critical_buckets
FROM {{bucket_capacities}}
GROUP BY region, day
