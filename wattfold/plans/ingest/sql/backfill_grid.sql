WITH newest AS (
    SELECT ts, region,
           any_value(load_mw ORDER BY fetched_at DESC, pull_id DESC) AS load_mw,
           any_value(wind_mw ORDER BY fetched_at DESC, pull_id DESC) AS wind_mw,
           any_value(solar_mw ORDER BY fetched_at DESC, pull_id DESC) AS solar_mw
    FROM {{resample_load_feed}}
    FULL JOIN {{fuel_bins}} USING (pull_id, ts)
    JOIN grid_pulls USING (pull_id)
    GROUP BY ALL
)
SELECT ts, region, load_mw,
       1.15 * max(load_mw) OVER (PARTITION BY region, (ts AT TIME ZONE 'America/Chicago')::DATE)
           AS capacity_mw,
       wind_mw, solar_mw
FROM newest
WHERE load_mw IS NOT NULL
