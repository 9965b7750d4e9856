WITH interruptions AS (
    SELECT region, first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) / 60e6 AS minutes
    FROM {{offline_windows}} AS w
    ASOF JOIN {{reading_instants}} AS r ON w.meter_id = r.meter_id AND first_ts >= r.ts
    JOIN cities USING (city)
), served AS (
    SELECT region, count(DISTINCT meter_id) AS meters FROM meter_telemetry JOIN cities USING (city) GROUP BY ALL
)
SELECT region, meters, count(first_ts) - count(last_ts) AS open_interruptions,
       count(*) FILTER (minutes <= 5) / meters AS maifi, count(*) FILTER (minutes > 5) / meters AS saifi,
       coalesce(sum(minutes) FILTER (minutes > 5), 0) / meters AS saidi_minutes,
       avg(minutes) FILTER (minutes > 5) AS caidi_minutes
FROM served LEFT JOIN interruptions USING (region)
GROUP BY region, meters
