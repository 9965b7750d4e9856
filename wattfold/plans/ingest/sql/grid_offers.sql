-- The rows that all pulls offer to the grid table, before key conflicts are settled.
WITH loads AS {{resample_load_feed}},
fuels AS {{fuel_bins}},
spans AS (
    SELECT pull_id, peak, greatest(l.first_ts, f.first_ts) AS first_ts,
           least(l.last_ts, f.last_ts) AS last_ts
    FROM (SELECT pull_id, min(ts) first_ts, max(ts) last_ts, max(load_mw) peak FROM loads GROUP BY ALL) l
    JOIN (SELECT pull_id, min(ts) first_ts, max(ts) last_ts FROM fuels GROUP BY ALL) f USING (pull_id)
)
SELECT ts, region, load_mw, 1.15 * peak AS capacity_mw, wind_mw, solar_mw, fetched_at, pull_id
FROM loads
LEFT JOIN fuels USING (pull_id, ts)
JOIN spans USING (pull_id)
JOIN grid_pulls USING (pull_id)
WHERE load_mw IS NOT NULL AND ts BETWEEN greatest(first_ts, last_ts - INTERVAL 24 HOUR) AND last_ts
