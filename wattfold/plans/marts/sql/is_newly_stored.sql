-- An expression: whether a row was stored after the first build of a merged mart.
coalesce(ingested_at >= TIMESTAMPTZ '2025-11-03 00:00:00Z', false)
