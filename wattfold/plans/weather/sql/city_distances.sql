-- The great-circle distance between every two cities of a region, by the haversine formula.
SELECT a.city, b.city AS other_city,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       ))) AS distance_km
FROM cities AS a JOIN cities AS b USING (region)
