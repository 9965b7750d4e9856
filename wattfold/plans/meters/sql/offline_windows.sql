SELECT meter_id, offline_ts AS first_ts, recovered_ts AS last_ts
FROM {{pair_outages}} AS outage
WHERE NOT EXISTS (
    FROM {{pair_outages}} AS earlier
    WHERE earlier.meter_id = outage.meter_id AND earlier.offline_ts < outage.offline_ts
      AND (earlier.recovered_ts IS NULL OR earlier.recovered_ts > outage.offline_ts)
)
