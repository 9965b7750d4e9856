"""Streaming ingestion of meter messages into the raw tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.plans.ingest.history import HISTORY_LOADED
from wattfold.session import cached, execute_concurrently, create_summary_df
from wattfold.sources.inputs import stream_input
from wattfold.sources.meter_messages import (
    EVENTS_TOPIC,
    TELEMETRY_TOPIC,
    TOPIC_TABLES,
    accepted_rows,
    decode_messages,
    rejected_messages,
)
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)

log = logging.getLogger(__name__)

MESSAGE_KEY = ("ts", "message_id")
_REPORT_COLUMNS = "batch_id bigint, readings bigint, events bigint, refused bigint"


@dataclass(frozen=True)
class BatchReport:
    """Counts of readings, events and rejected messages in one micro-batch."""

    batch_id: int
    readings: int
    events: int
    refused: int


def consume_meter_messages(
    store: Store,
    messages: DataFrame,
    topics: Sequence[str] | None = None,
    trigger: Trigger = DEFAULT_TRIGGER,
    report: Callable[[BatchReport], None] = log.info,
) -> StreamingQuery:
    """Append readings and events to their raw tables and quarantine rejected messages.

    If `topics` is set, other topics are left to other consumers; otherwise unknown topics are
    rejected. Duplicate payloads are kept, but each message is written exactly once across restarts.
    If another consumer has also written to a table, messages are deduplicated against it first.
    Each batch's report is stored in the `<topics>_messages_batches` table and passed to `report`.
    """
    name = "_".join([*sorted(topics or ["meter"]), "messages"])
    report_table = store.mart(f"{name}_batches", TableLayout(day_of="reported_at"))

    def write_batch(batch: DataFrame, mark: ProgressMarker) -> None:
        def append_topic_rows(topic: str) -> None:
            table = store.raw(TOPIC_TABLES[topic])
            rows = accepted_rows(batch, topic)
            if set(table.version().marks) <= {mark.writer, HISTORY_LOADED.writer}:
                table.append(rows, mark)
            else:
                table.insert_if_absent(rows, MESSAGE_KEY, probe=MESSAGE_KEY, mark=mark)

        with cached(batch):
            accepted_topic = F.when(F.isnull("reason"), F.col("topic"))
            counts = batch.agg(
                F.count_if(accepted_topic == TELEMETRY_TOPIC),
                F.count_if(accepted_topic == EVENTS_TOPIC),
                F.count("reason"),
            ).first()
            summary = BatchReport(mark.position, *counts)
            summary_df = create_summary_df(
                store.spark, [astuple(summary)], _REPORT_COLUMNS
            )
            summary_df = summary_df.withColumn("reported_at", F.current_timestamp())
            execute_concurrently(
                store.spark,
                partial(report_table.append, summary_df, mark),
                partial(store.quarantine(name).append, rejected_messages(batch), mark),
                *(
                    partial(append_topic_rows, topic)
                    for topic in topics or TOPIC_TABLES
                ),
            )
        report(summary)

    filtered_messages = (
        messages.filter(F.col("topic").isin(*topics)) if topics else messages
    )
    return start_stream(
        store, name, decode_messages(filtered_messages), write_batch, trigger
    )


def _consume_topic(store: Store, data_dir: str, topic: str) -> DataFrame:
    messages = stream_input(store.spark, data_dir, "meter_messages")
    consume_meter_messages(store, messages, [topic], AVAILABLE_NOW_TRIGGER)
    raw_df = store.raw(TOPIC_TABLES[topic]).read()
    return raw_df.select(
        "message_id", *raw_df.drop("message_id", "ingested_at").columns
    )


def run_stream_telemetry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Consume all available readings and return the raw telemetry table."""
    return _consume_topic(Store.open(spark, store_dir), data_dir, TELEMETRY_TOPIC)


def run_stream_meter_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Consume all available lifecycle events and return the raw events table."""
    return _consume_topic(Store.open(spark, store_dir), data_dir, EVENTS_TOPIC)
