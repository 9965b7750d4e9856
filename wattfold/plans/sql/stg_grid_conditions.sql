SELECT * EXCLUDE (ingested_at), if(capacity_mw <> 0, load_mw / capacity_mw, NULL) AS strain_ratio
FROM grid_conditions
