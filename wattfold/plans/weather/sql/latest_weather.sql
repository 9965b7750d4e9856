SELECT city, max(ts) AS latest_ts, last(temperature_c ORDER BY ts) AS latest_temp_c
FROM weather
GROUP BY city
