SELECT region, hour, strain_ratio, temperature_c AS temp_c,
       if(count(DISTINCT c) OVER whole > 1, regr_slope(strain_ratio, c) OVER whole, NULL) AS strain_per_c,
       strain_ratio - strain_per_c * c AS adjusted_ratio
FROM (SELECT *, temperature_c - least(temperature_c, 24) AS c FROM {{hourly_conditions}})
WINDOW whole AS (PARTITION BY region)
