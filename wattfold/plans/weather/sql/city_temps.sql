SELECT city, latest_ts, latest_temp_c, coalesce(latest_temp_c, 30) AS temp_c
FROM cities LEFT JOIN {{latest_weather}} USING (city)
