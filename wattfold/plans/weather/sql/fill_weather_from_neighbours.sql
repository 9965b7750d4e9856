SELECT pairs.city, hour, temp_c, other_city AS source_city, distance_km
FROM {{city_distances}} AS pairs JOIN {{hourly_city_temps}} AS own ON own.city = other_city
QUALIFY row_number() OVER (
    PARTITION BY pairs.city, hour ORDER BY other_city <> pairs.city, round(distance_km, 8), other_city
) = 1
