-- Each city's peak household demand per UTC day, beside the heat of its metered hours.
SELECT city,
       time_bucket(INTERVAL 1 DAY, hour) AS day,
       count(*) AS metered_hours,
       max(avg_power_kw) AS peak_kw,
       sum(cooling_degrees) AS cooling_degree_hours
FROM {fct_demand_weather}
LEFT JOIN {hourly_cooling_degrees} USING (city, hour)
GROUP BY ALL
