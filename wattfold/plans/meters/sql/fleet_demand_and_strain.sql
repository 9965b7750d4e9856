SELECT region, bucket, count(*) AS meters, sum(meter_kw) AS fleet_kw, strain_ratio,
       coalesce(strain_level, 'NORMAL') AS strain_level
FROM (
    SELECT region, bucket, meter_id, avg(power_kw) AS meter_kw
    FROM {{stg_meter_telemetry}} JOIN cities USING (city)
    GROUP BY ALL
) LEFT JOIN {{region_strain}} USING (region, bucket)
GROUP BY ALL
