"""Batch append of a backlog of landed meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import utc_day
from wattfold.operators.frames import union_by_name
from wattfold.plans.ingest.history import open_store_with_history
from wattfold.session import cached, execute_concurrently
from wattfold.sources.inputs import read_input
from wattfold.sources.meter_messages import (
    TELEMETRY_TOPIC,
    accepted_rows,
    decode_messages,
    rejected_messages,
)
from wattfold.sources.schemas import TELEMETRY
from wattfold.sources.store import Store
from wattfold.sources.table import ProgressMarker


def append_telemetry(
    store: Store, messages: DataFrame, marker: ProgressMarker | None = None
) -> DataFrame:
    """Append the valid readings in `messages` in a single commit and return the stored rows.

    Telemetry has no key to deduplicate on, so the append is only idempotent if `marker` is given.
    The commit is the last step, so a failed run appends nothing.
    """
    table = store.raw(TELEMETRY)
    with cached(
        decode_messages(messages.filter(F.col("topic") == TELEMETRY_TOPIC))
    ) as decoded:
        staged, _ = execute_concurrently(
            store.spark,
            lambda: table.stage(accepted_rows(decoded, TELEMETRY_TOPIC)),
            lambda: store.set_aside(
                "telemetry_backlog", rejected_messages(decoded), ["message_id"]
            ),
        )
    return table.append(staged, marker)


def run_append_telemetry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    backlog_id: str | None = None,
) -> DataFrame:
    """Append landed readings, once per `backlog_id` if given, and return row counts per UTC day."""
    store = open_store_with_history(spark, data_dir, store_dir, TELEMETRY)
    existing = store.raw(TELEMETRY).read()
    marker = ProgressMarker(f"backlog/{backlog_id}", 1) if backlog_id else None
    appended = append_telemetry(
        store, read_input(spark, data_dir, "meter_messages"), marker
    )
    return (
        union_by_name(existing, appended.withColumn("is_new", F.lit(True)))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count_if(F.isnull("is_new")).alias("rows_before"),
            F.count("is_new").alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.avg("power_kw").alias("avg_power_kw"),
        )
    )
