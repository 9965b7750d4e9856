-- How far each city's hour was above the point where air conditioning starts.
SELECT city,
       time_bucket(INTERVAL 1 HOUR, ts) AS hour,
       greatest(avg(temperature_c) - :cooling_threshold_c, 0) AS cooling_degrees
FROM {stg_weather}
WHERE temperature_c IS NOT NULL
GROUP BY ALL
