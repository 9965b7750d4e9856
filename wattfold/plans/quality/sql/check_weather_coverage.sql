SELECT city, city IN (SELECT city FROM cities) AS is_known, count(DISTINCT hour) AS metered_hours,
       count(DISTINCT hour) FILTER (temp_c IS NULL) AS uncovered_hours,
       count(*) FILTER (temp_c IS NULL) AS uncovered_readings,
       min(hour) FILTER (temp_c IS NULL) AS first_uncovered,
       max(hour) FILTER (temp_c IS NULL) AS last_uncovered
FROM {{readings_with_temp}}
GROUP BY city
