SELECT table_name, time_bucket(INTERVAL 1 HOUR, ingested_at) AS ingest_hour, count(*) AS row_count,
       count(DISTINCT ingested_at) AS batches, count(*) FILTER (delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds, max(ts) AS newest_ts
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay FROM {{raw_rows}})
GROUP BY ALL
