SELECT message_id, ts, meter_id, city, power_kw, voltage_v
FROM {{decoded_messages}}
WHERE topic = 'telemetry' AND reason IS NULL
