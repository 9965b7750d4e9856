SELECT region, bucket,
       lag(strain_level, 1, 'NORMAL') OVER (PARTITION BY region ORDER BY bucket) AS previous_level,
       strain_level, strain_ratio
FROM {{region_strain}}
QUALIFY strain_level <> previous_level
