WITH landed AS (
    SELECT ts, region, pull_id, load_mw AS feed_load_mw
    FROM {{resample_load_feed}} JOIN grid_pulls USING (pull_id)
    WHERE samples > 0
    QUALIFY row_number() OVER (PARTITION BY ts, region ORDER BY fetched_at DESC, pull_id DESC) = 1
)
SELECT landed.*, if(NOT isfinite(load_mw), NULL, load_mw) AS stored_load_mw,
       if(load_mw IS NULL, 'missing', if(NOT isfinite(load_mw), 'not_a_number', 'revised')) AS problem
FROM landed LEFT JOIN grid_conditions USING (ts, region)
WHERE load_mw IS NULL OR NOT isfinite(load_mw) OR abs(load_mw - feed_load_mw) > 0.001
