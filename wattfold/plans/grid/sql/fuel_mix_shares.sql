SELECT pull_id, position::INT AS position, region, fuel, avg(mw) AS mean_mw,
       mean_mw / nullif(sum(mean_mw) OVER (PARTITION BY pull_id), 0) AS share
FROM {{numeric_fuel_cells}} AS cells JOIN grid_pulls USING (pull_id)
WHERE mw IS NOT NULL
GROUP BY pull_id, cells.position, region, fuel
