SELECT ts, region, 53000 + 15000 * cos(2 * pi() * (h - 17) / 24) AS expected_load_mw,
       if(h > 6 AND h < 20, 4000 * sin(pi() * (h - 6) / 14), 0) AS expected_solar_mw,
       if(NOT isfinite(load_mw), NULL, load_mw - expected_load_mw) AS load_residual_mw,
       solar_mw - expected_solar_mw AS solar_residual_mw, wind_mw - 6000 AS wind_residual_mw
FROM (
    SELECT *, hour(ts AT TIME ZONE 'UTC') + minute(ts AT TIME ZONE 'UTC') / 60 AS h FROM grid_conditions
)
