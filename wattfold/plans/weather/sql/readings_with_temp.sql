-- Each reading with its hour and the city's temperature in that hour, null if there is none.
SELECT *
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour FROM meter_telemetry)
LEFT JOIN {{hourly_city_temps}} USING (city, hour)
