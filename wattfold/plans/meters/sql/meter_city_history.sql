SELECT meter_id, row_number() OVER in_time AS version, city, ts AS valid_from,
       lead(ts) OVER in_time AS valid_to
FROM (
    FROM {{reading_instants}}
    QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY meter_id ORDER BY ts)
)
WINDOW in_time AS (PARTITION BY meter_id ORDER BY ts)
