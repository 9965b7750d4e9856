SELECT payload_id, city, status, if(status IN ('ok', 'ragged'), len(times), 0) AS usable_rows
FROM {{inspected_payloads}}
