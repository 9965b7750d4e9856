-- Each meter message with its typed fields and the reason to refuse it.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS sent FROM meter_messages
), fields AS (
    SELECT message_id, topic, json_type(sent) AS kind, sent ->> 'ts' AS time_text,
           json_type(sent, 'meter_id') IN ('BIGINT', 'UBIGINT') AS is_numbered,
           sent ->> 'meter_id' AS sent_id, sent ->> 'city' AS city,
           try_cast((sent -> 'power_kw')::VARCHAR AS DECIMAL(34, 18)) * 1000 AS watts,
           try_cast((sent -> 'voltage_v')::VARCHAR AS DECIMAL(34, 18)) * 10 AS decivolts,
           sent ->> 'event_type' AS event_type, sent ->> 'detail' AS detail
    FROM parsed
)
SELECT message_id, topic, {{iso_instant}} AS ts,
       CASE WHEN is_numbered THEN printf('M%04d', sent_id::BIGINT) ELSE sent_id END AS meter_id,
       city,
       if(abs(watts % 1) = 0.5, 2 * round(watts * 0.5), round(watts)) / 1000 AS power_kw,
       if(abs(decivolts % 1) = 0.5, 2 * round(decivolts * 0.5), round(decivolts)) / 10 AS voltage_v,
       event_type, detail,
       CASE WHEN topic NOT IN ('telemetry', 'events') THEN 'unknown_topic'
            WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ts IS NULL THEN 'missing_ts'
            WHEN sent_id IS NULL THEN 'missing_meter_id'
            WHEN topic = 'telemetry' AND city IS NULL THEN 'missing_city'
            WHEN topic = 'telemetry' AND watts IS NULL THEN 'missing_power_kw'
            WHEN topic = 'events' AND event_type IS NULL THEN 'missing_event_type' END AS reason
FROM fields
