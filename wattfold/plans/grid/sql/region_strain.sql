-- Each region's strain and level per 5-minute bucket that has one.
SELECT *, {{strain_level}} AS strain_level
FROM (
    SELECT region, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(strain_ratio) AS strain_ratio
    FROM {{stg_grid_conditions}}
    WHERE isfinite(strain_ratio)
    GROUP BY ALL
)
