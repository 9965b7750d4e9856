SELECT message_id, ts, meter_id, event_type, detail
FROM {{decoded_messages}}
WHERE topic = 'events' AND reason IS NULL
