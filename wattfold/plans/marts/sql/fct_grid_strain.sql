SELECT bucket, load_mw, strain_ratio, {{strain_level}} AS strain_level,
       avg(temperature_c) AS statewide_temp_c
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           avg(load_mw) AS load_mw, avg(strain_ratio) AS strain_ratio
    FROM {{stg_grid_conditions}}
    GROUP BY ALL
) LEFT JOIN weather ON bucket <= ts AND ts < bucket + INTERVAL 1 HOUR
GROUP BY ALL
