FROM {{stg_grid_conditions}} WHERE NOT isfinite(strain_ratio) OR strain_ratio NOT BETWEEN 0 AND 1.5
