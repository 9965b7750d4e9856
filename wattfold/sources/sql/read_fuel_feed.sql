WITH picked AS (
    SELECT pull_id, line_no,
           first(fuel ORDER BY position) FILTER (fuel ILIKE '%wind%') AS wind_column,
           first(mw ORDER BY position) FILTER (fuel ILIKE '%wind%') AS wind_mw,
           first(fuel ORDER BY position) FILTER (fuel ILIKE '%solar%') AS solar_column,
           first(mw ORDER BY position) FILTER (fuel ILIKE '%solar%') AS solar_mw
    FROM {{numeric_fuel_cells}}
    GROUP BY ALL
)
SELECT pull_id, line_no, ts, wind_column, wind_mw, solar_column, solar_mw
FROM {{fuel_lines}} LEFT JOIN picked USING (pull_id, line_no)
