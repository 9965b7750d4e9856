SELECT region, elevated_pct, critical_pct, count(*) AS buckets,
       avg((strain_ratio < elevated_pct / 100)::INT) AS normal_share,
       avg((strain_ratio >= elevated_pct / 100 AND strain_ratio < critical_pct / 100)::INT)
           AS elevated_share,
       avg((strain_ratio >= critical_pct / 100)::INT) AS critical_share
FROM (
    SELECT *, unnest([85, 90, 95]) AS critical_pct
    FROM (SELECT *, unnest([70, 75, 80]) AS elevated_pct FROM {{region_strain}})
)
GROUP BY ALL
