-- The strain prediction without the prediction itself.
WITH strain AS {{region_strain}}
SELECT strain.region, strain.bucket, strain.strain_level AS actual_level, earlier.strain_level AS earlier_level
FROM strain
JOIN strain AS earlier ON earlier.region = strain.region AND earlier.bucket = strain.bucket - INTERVAL 1 HOUR
WHERE strain.bucket >= {{last_day_start}}
