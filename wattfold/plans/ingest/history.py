"""Create the raw tables and run the initial load of historical data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import utc_day
from wattfold.operators.frames import union_by_name
from wattfold.session import execute_concurrently
from wattfold.sources.inputs import read_input
from wattfold.sources.schemas import (
    RAW_TABLES,
    RawTable,
    enforce_schema,
    has_missing_required_values,
)
from wattfold.sources.store import Store
from wattfold.sources.table import ProgressMarker

HISTORY_LOADED = ProgressMarker("history", 1)


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint. No rows are committed."""


def load_history(store: Store, history: Mapping[RawTable, DataFrame]) -> None:
    """Load each table's historical data as is, skipping tables loaded by an earlier run.

    A null in a required column or a duplicate key in any table aborts the load for all tables.
    """
    pending = {
        table: enforce_schema(df, table)
        for table, df in history.items()
        if not store.raw(table).has_applied(HISTORY_LOADED)
    }
    writes = (
        partial(store.raw(table).stage, pending[table], clustered=True)
        for table in pending
    )
    *staged, _ = execute_concurrently(
        store.spark, *writes, partial(_validate_constraints, store, pending)
    )
    for table, staged_rows in zip(pending, staged):
        store.raw(table).append(staged_rows, HISTORY_LOADED)


def _validate_constraints(store: Store, history: Mapping[RawTable, DataFrame]) -> None:
    violation_dfs = []
    for table, df in history.items():
        violations = df.filter(has_missing_required_values(table)).select(
            F.lit(True).alias("has_null")
        )
        if table.keyed:
            by_key = union_by_name(df, store.raw(table).read()).groupBy(table.key)
            has_null = F.bool_or(has_missing_required_values(table)).alias("has_null")
            violations = by_key.agg(has_null, F.count("*").alias("copies")).filter(
                "has_null OR copies > 1"
            )
        rule = F.when(F.col("has_null"), "null in a required column").otherwise(
            "repeated key"
        )
        violation_dfs.append(
            violations.select(F.concat(F.lit(f"{table.name}: "), rule).alias("rule"))
        )
    if violation_dfs and (
        rule_counts := union_by_name(*violation_dfs).groupBy("rule").count().collect()
    ):
        raise ConstraintError(
            "; ".join(f"{rule} ({count})" for rule, count in sorted(rule_counts))
        )


def open_store_with_history(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: RawTable
) -> Store:
    """Open a store and load the history of `tables` from `data_dir` if it is not already loaded."""
    store = Store.open(spark, store_dir)
    load_history(
        store, {table: read_input(spark, data_dir, table.name) for table in tables}
    )
    return store


def daily_inventory(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct entity count and timestamp range per raw table and UTC day."""
    table_dfs = [
        raw_dfs[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.entity).alias("entity"),
            "ts",
        )
        for table in RAW_TABLES
    ]
    return (
        union_by_name(*table_dfs)
        .groupBy("table_name", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("entity").alias("entities"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def run_init_raw_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create the four raw tables, load their history and return the store's daily inventory."""
    return daily_inventory(
        open_store_with_history(spark, data_dir, store_dir, *RAW_TABLES).scan_raw()
    )
