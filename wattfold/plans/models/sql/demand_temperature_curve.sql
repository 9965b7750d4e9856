SELECT city, (floor(round(temp_c * 1.8 + 32, 6) / 5) * 5)::INT AS band_f, count(DISTINCT hour) AS hours,
       count(*) AS readings, avg(power_kw) AS avg_power_kw
FROM {{readings_with_temp}}
WHERE temp_c IS NOT NULL
GROUP BY ALL
