WITH temps AS (FROM {{parse_weather}} WHERE temperature_c IS NOT NULL),
observed AS (
    SELECT city, ts, last(temperature_c ORDER BY fetched_at, payload_id, position) AS observed_c
    FROM temps
    WHERE fetched_at >= ts
    GROUP BY ALL
)
SELECT ((epoch_us(ts) - epoch_us(fetched_at)) // 21600000000 * 6)::INT AS lead_hours,
       count(*) AS forecasts, avg(temperature_c - observed_c) AS bias_c,
       avg(abs(temperature_c - observed_c)) AS mae_c,
       sqrt(avg((temperature_c - observed_c) ** 2)) AS rmse_c
FROM temps JOIN observed USING (city, ts)
WHERE fetched_at < ts
GROUP BY ALL
