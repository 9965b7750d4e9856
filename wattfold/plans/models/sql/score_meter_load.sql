SELECT ts, meter_id, city, power_kw, voltage_v, known_c AS temp_c, 0.82 + 0.325 * c AS expected_kw,
       round(power_kw - expected_kw, 6) AS residual_kw, power_kw - (1.15 + 0.4 * c) > 1e-9 AS is_spike,
       voltage_v NOT BETWEEN 235.5 AND 244.5 AS is_voltage_abnormal
FROM (
    SELECT *, coalesce(temp_c, 30) AS known_c, greatest(known_c - 24, 0) AS c
    FROM {{readings_with_temp}}
)
