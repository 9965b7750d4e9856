-- The load forecast without the forecast itself.
WITH loads AS {{hourly_loads}},
wanted AS (
    SELECT region, {{last_day_start}} + to_hours(unnest(range(24))) AS hour
    FROM loads
    WHERE loads.hour < {{last_day_start}}
    GROUP BY region
    HAVING count(*) >= 48
)
SELECT region, hour, loads.mw AS actual_mw, earlier.mw AS previous_day_mw
FROM wanted
LEFT JOIN loads USING (region, hour)
LEFT JOIN (SELECT region, hour + INTERVAL 24 HOUR AS hour, mw FROM loads) AS earlier USING (region, hour)
