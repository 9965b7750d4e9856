"""Jobs that ingest landed input into the raw tables."""
