-- More hours than a day has would mean that the join to the weather multiplied rows.
SELECT * FROM {daily_city_demand} WHERE metered_hours > 24
