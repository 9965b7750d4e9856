"""Ingestion monitoring metrics for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import seconds_between, time_bucket
from wattfold.operators.frames import union_by_name
from wattfold.settings import HOUR
from wattfold.sources.inputs import read_history


def ingest_counts(
    raw_dfs: Mapping[str, DataFrame], late_after_seconds: float = HOUR
) -> DataFrame:
    """Return row counts, batch counts and lateness metrics per raw table and UTC ingestion hour.

    Rows in the same batch share an `ingested_at`. Forecasts have a negative delay. Rows with a null
    `ingested_at` are grouped separately under a null hour.
    """
    table_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in raw_dfs.items()
    )
    delay = seconds_between("ts", "ingested_at")
    return (
        union_by_name(*table_dfs)
        .groupBy("table_name", time_bucket("ingested_at", HOUR).alias("ingest_hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingested_at").alias("batches"),
            F.count_if(delay > late_after_seconds).alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
            F.max("ts").alias("newest_ts"),
        )
    )


def run_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tables and return their row, batch and lateness metrics per ingestion hour."""
    return ingest_counts(read_history(spark, data_dir))
