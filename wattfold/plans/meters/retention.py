"""Telemetry retention: move expired raw readings into an archive of 5-minute aggregates."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import time_bucket, utc_day
from wattfold.operators.frames import union_by_name
from wattfold.operators.ordered import AggSpecs, build_agg_exprs, build_merge_agg_exprs
from wattfold.sources.inputs import read_input
from wattfold.sources.schemas import TELEMETRY
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker, Table

# `run_retire_old_telemetry` replays two nightly runs: data ingested before the first, then the rest.
CUTOFFS = (datetime(2025, 11, 3, tzinfo=UTC), datetime(2025, 11, 4, tzinfo=UTC))

_BUCKET_KEYS = ("meter_id", "city", "bucket")
_ARCHIVE_RUN_KEY = "retirement"


class TelemetryArchive:
    """The `downsample_telemetry` aggregates of all readings archived from the `raw` table.

    Sums are stored alongside means so late-arriving readings can be merged into a bucket whose raw
    rows are already deleted. Each run stages aggregates of the expired readings, deletes those
    readings, then merges the aggregates into the archive. The run number is committed at each step:
    a run that fails after the delete is completed by the next, and an earlier failure has no effect.
    """

    name = "telemetry_archive"
    layout = TableLayout("bucket", order_by=("meter_id",))

    def __init__(self, store: Store, raw: Table):
        self.raw = raw
        self.table = store.mart(self.name, self.layout)
        self._parked = store.state(f"{self.name}_parked", self.layout)

    def retire(self, cutoff: datetime) -> None:
        """Move readings before `cutoff` into the archive without scanning later partitions."""
        self._add_parked()
        last_day = (cutoff.astimezone(UTC) - timedelta.resolution).date().isoformat()
        is_expired = F.col("ts") < cutoff

        def stage_and_drop_expired(readings: DataFrame) -> DataFrame:
            expired = readings.filter(is_expired).withColumn(
                "bucket", time_bucket("ts")
            )
            self._parked.replace(
                expired.groupBy(*_BUCKET_KEYS).agg(*build_agg_exprs(_totals()))
            )
            return readings.filter(~is_expired)

        days = [day for day in self.raw.days() if day <= last_day]
        self.raw.rewrite(
            days,
            stage_and_drop_expired,
            ProgressMarker(
                _ARCHIVE_RUN_KEY, (self.raw.position(_ARCHIVE_RUN_KEY) or 0) + 1
            ),
        )
        self._add_parked()

    def inventory(self) -> DataFrame:
        """Return raw and archived reading counts and combined statistics per UTC day and city."""
        raw = self.raw.read().groupBy(utc_day("ts").alias("day"), "city")
        raw = raw.agg(*build_agg_exprs(_totals()))
        archived = self.table.read().withColumn("day", utc_day("bucket"))
        archived_count = F.zeroifnull(
            F.sum(F.when(F.isnotnull("bucket"), F.col("readings")))
        )
        count_exprs = F.count("bucket").alias("archive_rows"), archived_count.alias(
            "archived_readings"
        )
        combined = (
            union_by_name(raw, archived)
            .groupBy("day", "city")
            .agg(*count_exprs, *build_merge_agg_exprs(_totals()))
        )
        return combined.withColumns(_means()).select(
            "day",
            "city",
            (F.col("readings") - F.col("archived_readings")).alias("raw_readings"),
            *(
                "archive_rows",
                "archived_readings",
                "avg_power_kw",
                "max_power_kw",
                "avg_voltage_v",
            ),
        )

    def _add_parked(self) -> None:
        run_number = self.raw.position(_ARCHIVE_RUN_KEY)
        if run_number is None or self.table.has_applied(
            ProgressMarker(_ARCHIVE_RUN_KEY, run_number)
        ):
            return
        staged = self._parked.read()

        def merge_staged(existing: DataFrame) -> DataFrame:
            totals = (
                union_by_name(existing, staged)
                .groupBy(*_BUCKET_KEYS)
                .agg(*build_merge_agg_exprs(_totals()))
            )
            return totals.withColumns(_means())

        self.table.rewrite(
            self._parked.days(),
            merge_staged,
            ProgressMarker(_ARCHIVE_RUN_KEY, run_number),
        )


def _totals() -> AggSpecs:
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    return {
        "readings": (F.sum, F.lit(1)),
        "voltage_readings": (F.sum, F.isnotnull("voltage_v").cast("int")),
        **{
            f"{name}_{measure}": (agg_func, F.col(measure))
            for measure in ("power_kw", "voltage_v")
            for name, agg_func in agg_funcs.items()
        },
    }


def _means() -> dict[str, Column]:
    return {
        "avg_power_kw": F.col("sum_power_kw") / F.col("readings"),
        "avg_voltage_v": F.try_divide("sum_voltage_v", "voltage_readings"),
    }


def run_retire_old_telemetry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: tuple[datetime, datetime] = CUTOFFS,
) -> DataFrame:
    """Run archival twice on a copy of the telemetry and summarize the raw and archived readings."""
    store = Store.open(spark, store_dir)
    readings = read_input(spark, data_dir, TELEMETRY.name)
    recent_table = store.mart("recent_telemetry", TELEMETRY.layout)
    archive = TelemetryArchive(store, recent_table)
    is_second_batch = F.coalesce(F.col("ingested_at") >= cutoffs[0], F.lit(False))
    for batch_id, (batch_filter, cutoff) in enumerate(
        zip((~is_second_batch, is_second_batch), cutoffs)
    ):
        recent_table.append(
            readings.filter(batch_filter), ProgressMarker("night", batch_id)
        )
        archive.retire(cutoff)
    return archive.inventory()
