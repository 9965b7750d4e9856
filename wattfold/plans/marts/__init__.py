"""The three data marts, maintained by full rebuild or incremental merge."""
