-- The days that have a load shape.
SELECT region, (hour AT TIME ZONE 'UTC')::DATE AS day
FROM {{hourly_loads}}
GROUP BY ALL
HAVING count(*) = 24 AND avg(mw) > 0
