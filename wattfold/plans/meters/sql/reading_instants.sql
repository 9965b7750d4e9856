-- Each meter's distinct reading times, with the microseconds to the next one.
SELECT meter_id, ts, avg(power_kw) AS power_kw, min(city) AS city,
       lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS next_ts,
       epoch_us(next_ts) - epoch_us(ts) AS pause
FROM meter_telemetry
GROUP BY meter_id, ts
