SELECT field, name, count(*) AS readings,
       first(name) OVER (PARTITION BY field, lower(trim(name, ' ')) ORDER BY count(*) DESC, name) AS usual_name
FROM (SELECT unnest(['meter_id', 'city']) AS field, unnest([meter_id, city]) AS name FROM meter_telemetry)
GROUP BY field, name
QUALIFY name <> usual_name
