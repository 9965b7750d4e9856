SELECT date_trunc('day', max(ts) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' FROM grid_conditions
