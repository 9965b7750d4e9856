SELECT city, time_bucket(INTERVAL 1 HOUR, ts) AS hour, avg(temperature_c) AS temp_c
FROM weather
WHERE temperature_c IS NOT NULL
GROUP BY ALL
