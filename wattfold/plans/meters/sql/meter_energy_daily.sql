SELECT meter_id, (ts AT TIME ZONE 'UTC')::DATE AS day, sum(held) AS covered_seconds,
       sum(greatest(power_kw, 0) * held) / 3600 AS import_kwh,
       sum(greatest(-power_kw, 0) * held) / 3600 AS export_kwh
FROM (SELECT *, if(pause <= 15e6, pause / 1e6, 5) AS held FROM {{reading_instants}})
GROUP BY ALL
