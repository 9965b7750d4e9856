-- The cells of each file's numeric columns.
WITH cells AS (
    SELECT pull_id, line_no, generate_subscripts(header, 1) AS position,
           unnest(header) AS fuel, unnest(cells) AS cell
    FROM {{fuel_lines}}
)
SELECT pull_id, line_no, position, fuel, try_cast(nullif(cell, 'NaN') AS DOUBLE) AS mw
FROM cells
QUALIFY bool_and(cell IN ('', 'NaN') OR coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
        OVER (PARTITION BY pull_id, position)
