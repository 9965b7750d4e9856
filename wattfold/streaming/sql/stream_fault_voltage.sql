SELECT faults.meter_id, fault_ts, count(ts) AS readings,
       min(voltage_v) AS min_voltage_v, max(voltage_v) AS max_voltage_v,
       coalesce(bool_or(voltage_v NOT BETWEEN 235.5 AND 244.5), false) AS is_confirmed
FROM (SELECT DISTINCT meter_id, ts AS fault_ts FROM meter_events WHERE event_type = 'fault') AS faults
LEFT JOIN meter_telemetry
    ON faults.meter_id = meter_telemetry.meter_id AND abs(epoch_us(ts) - epoch_us(fault_ts)) <= 30e6
GROUP BY ALL
