-- Days on which a city was metered but has no temperature at all.
SELECT * FROM {daily_city_demand} WHERE cooling_degree_hours IS NULL
