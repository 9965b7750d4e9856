"""Insert-only loads into keyed raw tables, with row count auditing."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.functions.temporal import utc_day
from wattfold.operators.frames import count_rows_per_frame, union_by_name
from wattfold.operators.ranking import first_per_key
from wattfold.session import cached
from wattfold.sources.schemas import RawTable
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker

INGEST_LOG = "ingest_log"


@dataclass(frozen=True)
class Load:
    """Result of one ingest run: the prior table snapshot, the incoming rows and the inserted rows.

    All three DataFrames scan immutable files, so they can be evaluated at any later time.
    """

    table: RawTable
    before: DataFrame
    offered: DataFrame
    added: DataFrame
    order_by: Sequence[str]

    def counts(self) -> DataFrame:
        """Return one row: `table_name`, `rows_before`, `rows_offered`, `rows_added`, `rows_after`."""
        counts = count_rows_per_frame(
            rows_before=self.before, rows_offered=self.offered, rows_added=self.added
        )
        rows_after = (F.col("rows_before") + F.col("rows_added")).alias("rows_after")
        return counts.select(
            F.lit(self.table.name).alias("table_name"), "*", rows_after
        )

    def per_delivery(self, delivery_col: str, measure: str) -> DataFrame:
        """Return incoming and inserted counts and the mean inserted `measure` per pull or payload."""
        key = self.table.key
        inserted = first_per_key(self.offered, key, self.order_by).join(
            self.added, key, "left_semi"
        )
        group_cols = F.col(delivery_col).alias("delivery_id"), F.col(
            self.table.entity
        ).alias("place")
        return (
            union_by_name(
                self.offered.drop(measure), inserted.withColumn("is_added", F.lit(True))
            )
            .groupBy(*group_cols, "fetched_at")
            .agg(
                F.count_if(F.isnull("is_added")).alias("rows_offered"),
                F.count("is_added").alias("rows_added"),
                F.avg(measure).alias("mean_added"),
            )
        )

    def resulting_table(self) -> DataFrame:
        """Return the table after this run, with an `is_new` flag instead of `ingested_at`."""
        return union_by_name(
            self.before.withColumn("is_new", F.lit(False)),
            self.added.withColumn("is_new", F.lit(True)),
        ).drop("ingested_at")


def offer_rows(
    store: Store, table: RawTable, offers: DataFrame, order_by: Sequence[str]
) -> Load:
    """Insert rows with new keys, setting `ingested_at` to the write time. The first write wins.

    Incoming rows are deduplicated by key, keeping the first by `order_by`. Incoming and inserted
    row counts per region or city are appended to the `ingest_log` table. `offers` is read twice.

    The write time is the load ID and is committed with both the data and the log entries. If a run
    stops between the two commits, the next run backfills the log from the rows with that timestamp.
    The incoming count cannot be recovered, so `rows_offered` is null in those entries.
    """
    target = store.raw(table)
    ingest_log = store.mart(INGEST_LOG, TableLayout(day_of="loaded_at"))
    writer_id = f"loads/{table.name}"

    def log_counts(load_id: int, counts: DataFrame) -> None:
        entries = counts.select(
            F.timestamp_micros(F.lit(load_id)).alias("loaded_at"),
            F.lit(table.name).alias("table_name"),
            F.col(table.entity).alias("entity"),
            F.col("rows_offered").cast("long"),
            "rows_added",
        )
        ingest_log.append(entries, ProgressMarker(writer_id, load_id))

    existing = target.read()
    prev_load_id = target.position(writer_id) or 0
    if prev_load_id and not ingest_log.has_applied(
        ProgressMarker(writer_id, prev_load_id)
    ):
        unlogged = existing.filter(
            F.col("ingested_at") == F.timestamp_micros(F.lit(prev_load_id))
        )
        counts = count_rows_per_frame(table.entity, rows_added=unlogged)
        log_counts(prev_load_id, counts.withColumn("rows_offered", F.lit(None)))

    load_id = max(time.time_ns() // 1000, prev_load_id + 1)
    timestamped = offers.withColumn("ingested_at", F.timestamp_micros(F.lit(load_id)))
    by_entity_day = offers.groupBy(table.entity, utc_day("ts"))
    with cached(
        by_entity_day.agg(F.min("ts").alias("ts"), F.count("*").alias("offers"))
    ) as daily_counts:
        marker = ProgressMarker(writer_id, load_id)
        inserted = target.insert_if_absent(
            timestamped, table.key, order_by, mark=marker, dated=daily_counts
        )
        combined = union_by_name(
            daily_counts.select(table.entity, "offers"), inserted.select(table.entity)
        )
        counts = combined.groupBy(table.entity).agg(
            F.sum("offers").alias("rows_offered"),
            F.count_if(F.isnull("offers")).alias("rows_added"),
        )
        log_counts(load_id, counts)
    return Load(table, existing, offers, inserted, order_by)
