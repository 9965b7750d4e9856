"""Batch jobs.

Each module provides DataFrame transformations and `run_*` entry points that apply them to the
tables in a data directory. Jobs that write output also accept `store_dir` and use a new temporary
store if it is omitted.
"""
