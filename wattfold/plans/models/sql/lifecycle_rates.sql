SELECT meter_id, readings, coalesce(all_outages, 0) AS outages, coalesce(all_faults, 0) AS faults,
       outages / readings AS offline_rate, faults / readings AS fault_rate, recovery_rate,
       offline_rate / 0.0005 AS offline_factor, fault_rate / 0.0002 AS fault_factor,
       recovery_rate / 0.05 AS recovery_factor
FROM (SELECT meter_id, count(*) AS readings FROM meter_telemetry GROUP BY ALL)
LEFT JOIN (
    SELECT meter_id, count(*) AS all_outages, count(recovered_ts) / (sum(offline_seconds) / 5) AS recovery_rate
    FROM {{pair_outages}}
    GROUP BY ALL
) USING (meter_id)
LEFT JOIN (
    SELECT meter_id, count(DISTINCT ts) AS all_faults FROM meter_events WHERE event_type = 'fault' GROUP BY ALL
) USING (meter_id)
