WITH pairs AS (
    SELECT region, strain_ratio AS y,
           unnest(['wind_mw', 'solar_mw', 'temperature_c', 'humidity_pct', 'wind_speed_kmh']) AS driver,
           unnest([wind_mw, solar_mw, temperature_c, humidity_pct, wind_speed_kmh]) AS x
    FROM {{hourly_conditions}}
), fits AS (
    SELECT region, driver, count(x) AS hours, corr(y, x) AS r, regr_slope(y, x) AS b,
           count(x) >= 3 AND min(x) < max(x) AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS varies
    FROM pairs
    GROUP BY region, driver
)
SELECT region, driver, hours, if(varies, r, NULL) AS correlation, if(varies, b, NULL) AS slope
FROM fits
