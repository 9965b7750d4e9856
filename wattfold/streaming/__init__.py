"""Structured Streaming jobs.

Meter data can arrive days late and must never be dropped, so no job sets a watermark or buffers
rows. Results are written immediately and updated when late data arrives. Small aggregates are kept
in Spark's state store. State that grows with the history is kept in day-partitioned tables, and each
micro-batch reads only the affected partitions.
"""
