WITH blocked AS (
    SELECT if(model = 'stg_grid_conditions', 'fct_grid_strain', 'fct_meter_health') AS mart,
           string_agg(check_name, ',' ORDER BY check_name) AS blocked_by
    FROM {{quality_report}}
    WHERE status = 'fail'
    GROUP BY ALL
)
SELECT mart, if(blocked_by IS NULL, 'published', 'blocked') AS status, blocked_by,
       if(blocked_by IS NULL, size, NULL) AS row_count
FROM {{mart_sizes}} LEFT JOIN blocked USING (mart)
