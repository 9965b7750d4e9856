SELECT region, (bucket AT TIME ZONE 'UTC')::DATE AS day, level AS strain_level,
       count(*) FILTER (strain.strain_level = level) AS buckets, buckets / count(*) AS share
FROM (SELECT *, unnest(['NORMAL', 'ELEVATED', 'CRITICAL']) AS level FROM {{region_strain}}) AS strain
GROUP BY region, day, level
