"""Helpers for writing streams to the store's tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.operators.frames import union_by_name
from wattfold.session import cached, short_lived_steps
from wattfold.settings import REPORTING_INTERVAL_SECONDS
from wattfold.sources.store import Store
from wattfold.sources.table import ProgressMarker

# Keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, Any]
# Called for every micro-batch so that each one sees the current lookup data.
LookupLoader = Callable[[], DataFrame]


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a trigger that runs a micro-batch every `seconds` seconds."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
DEFAULT_TRIGGER = processing_time_trigger(REPORTING_INTERVAL_SECONDS)


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, ProgressMarker], Any],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream `name`. With `AVAILABLE_NOW_TRIGGER`, block until it terminates.

    Spark may replay the last micro-batch after a restart. The replay has the same progress marker,
    so tables that have already committed it skip it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, keeping markers unique.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_steps(store.spark):
            write_batch(batch, ProgressMarker(f"{name}/{query_id}", batch_id))

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.checkpoint(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    if trigger == AVAILABLE_NOW_TRIGGER:
        query.awaitTermination()
    return query


def start_meter_streams(
    store: Store,
    name: str,
    readings: DataFrame,
    events: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, ProgressMarker], Any],
    trigger: Trigger,
) -> StreamingQuery:
    """Run `start_stream` on the union of readings and events so they share one checkpoint."""
    events = events.select("ts", "meter_id", "event_type")
    combined = union_by_name(readings, events.withColumn("is_event", F.lit(True)))

    def split_and_write(batch: DataFrame, marker: ProgressMarker) -> None:
        new_readings = batch.filter(F.isnull("is_event")).select(readings.columns)
        # Cache the few event rows to avoid rescanning the whole batch on every action.
        with cached(batch.filter("is_event").select(events.columns)) as new_events:
            write_batch(new_readings, new_events, marker)

    return start_stream(store, name, combined, split_and_write, trigger)
