SELECT hour, city,
       strftime(hour AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00|') || city AS demand_weather_id,
       avg(power_kw) AS avg_power_kw, min(temp_c) AS avg_temp_c
FROM {{readings_with_temp}}
GROUP BY hour, city
