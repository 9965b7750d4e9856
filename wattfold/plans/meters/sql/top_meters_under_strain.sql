SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY energy_kwh DESC, meter_id)::INT AS meter_rank,
       meter_id, readings, energy_kwh
FROM (
    SELECT region, meter_id, count(*) AS readings, round(sum(power_kw), 3) * 5 / 3600 AS energy_kwh
    FROM {{stg_meter_telemetry}}
    JOIN cities USING (city)
    JOIN {{region_strain}} USING (region, bucket)
    WHERE strain_level <> 'NORMAL'
    GROUP BY ALL
)
QUALIFY meter_rank <= 10
