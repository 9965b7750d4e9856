SELECT table_name, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS row_count,
       count(DISTINCT entity) AS entities, min(ts) AS first_ts, max(ts) AS last_ts
FROM {{raw_rows}}
GROUP BY ALL
