-- Hourly strain, renewable output and weather per region, for the hours with a strain.
FROM (
    SELECT region, time_bucket(INTERVAL 1 HOUR, ts) AS hour,
           avg(strain_ratio) FILTER (isfinite(strain_ratio)) AS strain_ratio,
           avg(wind_mw) AS wind_mw, avg(solar_mw) AS solar_mw
    FROM {{stg_grid_conditions}}
    GROUP BY ALL
) LEFT JOIN (
    SELECT region, time_bucket(INTERVAL 1 HOUR, ts) AS hour, avg(temperature_c) AS temperature_c,
           avg(humidity_pct) AS humidity_pct, avg(wind_speed_kmh) AS wind_speed_kmh
    FROM weather JOIN cities USING (city)
    GROUP BY ALL
) USING (region, hour)
WHERE strain_ratio IS NOT NULL
