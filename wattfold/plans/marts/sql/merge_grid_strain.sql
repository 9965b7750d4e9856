WITH ages AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           bool_and({{is_newly_stored}}) AS all_new, bool_or({{is_newly_stored}}) AS any_new
    FROM grid_conditions
    GROUP BY ALL
)
SELECT mart.*,
       CASE WHEN all_new THEN 'inserted'
            WHEN any_new OR EXISTS (
                FROM weather
                WHERE {{is_newly_stored}} AND bucket <= ts AND ts < bucket + INTERVAL 1 HOUR
            ) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM {{fct_grid_strain}} AS mart JOIN ages USING (bucket)
