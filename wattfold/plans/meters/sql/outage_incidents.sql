WITH RECURSIVE outages AS (
    SELECT o.meter_id, offline_ts, city, row_number() OVER (ORDER BY offline_ts, o.meter_id) AS id
    FROM {{pair_outages}} AS o
    ASOF LEFT JOIN {{reading_instants}} AS r ON o.meter_id = r.meter_id AND offline_ts >= r.ts
), links AS (
    SELECT a.id, b.id AS other
    FROM outages AS a
    JOIN outages AS b
        ON b.offline_ts BETWEEN a.offline_ts - INTERVAL 60 SECOND AND a.offline_ts + INTERVAL 60 SECOND
    LEFT JOIN {{city_distances}} AS d ON d.city = a.city AND d.other_city = b.city
    WHERE a.city = b.city OR distance_km <= 50
), reachable(id, other) AS (
    SELECT id, id FROM outages
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
), incidents AS (
    SELECT id, min(other) AS incident FROM reachable GROUP BY id
)
SELECT meter_id, offline_ts, city, min(offline_ts) OVER whole AS incident_start,
       arg_min(meter_id, id) OVER whole AS first_meter_id, count(*) OVER whole AS incident_outages,
       count(DISTINCT city) OVER whole AS incident_cities
FROM outages JOIN incidents USING (id)
WINDOW whole AS (PARTITION BY incident)
