SELECT pull_id, time_bucket(INTERVAL 5 MINUTE, ts) AS ts,
       avg(wind_mw) AS wind_mw, avg(solar_mw) AS solar_mw
FROM {{read_fuel_feed}}
GROUP BY ALL
