SELECT city, count(*) AS readings,
       if(min(c) < max(c), regr_intercept(power_kw, c), NULL) AS base_kw,
       if(min(c) < max(c), regr_slope(power_kw, c), NULL) AS cooling_kw_per_c,
       if(min(c) < max(c) AND min(power_kw) < max(power_kw), regr_r2(power_kw, c), NULL) AS r_squared
FROM (SELECT *, round(greatest(temp_c - 24, 0), 6) AS c FROM {{readings_with_temp}})
WHERE temp_c IS NOT NULL
GROUP BY city
