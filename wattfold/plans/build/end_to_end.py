"""End-to-end pipeline from landed input to published marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import count_rows_per_frame, union_by_name
from wattfold.plans.build.marts import build_marts
from wattfold.plans.ingest.history import open_store_with_history
from wattfold.plans.ingest.refresh import refresh_sources
from wattfold.session import execute_concurrently
from wattfold.settings import LOOKBACK_HOURS, REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import stream_input
from wattfold.sources.schemas import RAW_TABLES
from wattfold.sources.store import Store
from wattfold.streaming.consumer import consume_meter_messages
from wattfold.streaming.runner import AVAILABLE_NOW_TRIGGER


def refresh_and_build(
    store: Store,
    data_dir: str,
    hours: float | None = LOOKBACK_HOURS,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Ingest all landed input, then build the marts from the updated raw tables.

    Each step skips data it has already stored, so an interrupted run can be resumed by rerunning.
    Returns (table_name, status, rows_added, row_count) for each raw table and mart.
    """
    raw_before = store.scan_raw()
    start_versions = {table: store.raw(table).version().number for table in RAW_TABLES}
    messages = stream_input(store.spark, data_dir, "meter_messages")
    execute_concurrently(
        store.spark,
        lambda: refresh_sources(store, data_dir, hours),
        lambda: consume_meter_messages(store, messages, trigger=AVAILABLE_NOW_TRIGGER),
    )
    load_reports = [
        _table_report(
            table.name, raw_before[table.name], *store.raw(table).changes_since(version)
        )
        for table, version in start_versions.items()
    ]
    mart_report = build_marts(store, store.scan_raw(), interval_seconds).outcomes()
    return union_by_name(
        *load_reports,
        mart_report.withColumnRenamed("mart", "table_name").drop("blocked_by")
    )


def _table_report(
    name: str, before_df: DataFrame, dropped_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Build the report row for a raw table. Compacted rows count as both dropped and added."""
    rows_added = F.col("added") - F.col("dropped")
    return count_rows_per_frame(
        rows_before=before_df, dropped=dropped_df, added=added_df
    ).select(
        F.lit(name).alias("table_name"),
        F.lit("loaded").alias("status"),
        rows_added.alias("rows_added"),
        (F.col("rows_before") + rows_added).alias("row_count"),
    )


def run_refresh_and_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Load historical data if needed, ingest landed input and build marts with quality checks."""
    store = open_store_with_history(spark, data_dir, store_dir, *RAW_TABLES)
    return refresh_and_build(store, data_dir, interval_seconds=interval_seconds)
