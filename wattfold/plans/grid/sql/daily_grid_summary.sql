WITH by_bucket AS (
    SELECT region, (bucket AT TIME ZONE 'America/Chicago')::DATE AS day, count(*) AS buckets,
           sum(mw) / 12 AS energy_mwh, max(mw) AS peak_load_mw,
           first(bucket ORDER BY mw DESC, bucket) AS peak_bucket
    FROM {{bucket_loads}}
    GROUP BY ALL
), by_row AS (
    SELECT region, (ts AT TIME ZONE 'America/Chicago')::DATE AS day,
           min(capacity_mw - load_mw) FILTER (capacity_mw <> 0) AS min_reserve_mw,
           sum(wind_mw + solar_mw) / nullif(sum(load_mw) FILTER (wind_mw + solar_mw IS NOT NULL), 0)
               AS renewable_share
    FROM grid_conditions
    WHERE isfinite(load_mw)
    GROUP BY ALL
)
FROM by_bucket JOIN by_row USING (region, day)
