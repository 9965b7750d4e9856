-- For how long the grid as a whole was strained on each UTC day.
SELECT time_bucket(INTERVAL 1 DAY, bucket) AS day,
       5 * count_if(strain_level = 'ELEVATED') AS elevated_minutes,
       5 * count_if(strain_level = 'CRITICAL') AS critical_minutes
FROM {fct_grid_strain}
GROUP BY ALL
