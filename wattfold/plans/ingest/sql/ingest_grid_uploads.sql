WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS sent, sent ->> 'ts' AS time_text
    FROM grid_uploads
), offers AS (
    SELECT upload_id, received_at, {{iso_instant}} AS ts,
           if(json_exists(sent, '$.region'), sent ->> 'region', 'MAIN') AS region,
           try_cast((sent -> 'load_mw')::VARCHAR AS DOUBLE) AS load_mw,
           try_cast((sent -> 'capacity_mw')::VARCHAR AS DOUBLE) AS capacity_mw,
           try_cast((sent -> 'wind_mw')::VARCHAR AS DOUBLE) AS wind_mw,
           try_cast((sent -> 'solar_mw')::VARCHAR AS DOUBLE) AS solar_mw
    FROM parsed
), valid AS (
    SELECT offers.*,
           stored.ts IS NULL
               AND row_number() OVER (PARTITION BY ts, region ORDER BY received_at, upload_id) = 1
               AS wins
    FROM offers LEFT JOIN grid_conditions AS stored USING (ts, region)
    WHERE ts IS NOT NULL AND region IS NOT NULL AND offers.load_mw IS NOT NULL
)
SELECT upload_id, ts, region, load_mw, capacity_mw, wind_mw, solar_mw,
       CASE wins WHEN true THEN 'inserted' WHEN false THEN 'skipped' ELSE 'rejected' END AS outcome
FROM grid_uploads LEFT JOIN valid USING (upload_id)
