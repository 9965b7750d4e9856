WITH first_run AS (
    SELECT 'grid_conditions' AS table_name, count(*) FILTER (NOT is_new) AS rows_before,
           (SELECT count(*) FROM {{grid_offers}}) AS rows_offered,
           count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
    FROM {{ingest_grid}}
    UNION ALL
    SELECT 'weather', count(*) FILTER (NOT is_new), (SELECT count(*) FROM {{parse_weather}}),
           count(*) FILTER (is_new), count(*)
    FROM {{ingest_weather}}
)
SELECT 1 AS run, * FROM first_run
UNION ALL
SELECT 2, table_name, rows_after, rows_offered, 0, rows_after FROM first_run
