"""Streaming detection of gaps in meter readings, independent of status events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.functions.temporal import seconds_between
from wattfold.operators.frames import union_by_name
from wattfold.operators.intervals import boundary_events
from wattfold.operators.ordered import build_agg_exprs, running
from wattfold.operators.sessions import aggregate_time_buckets
from wattfold.plans.meters.outages import METER_KEYS, METER_TS_KEYS
from wattfold.settings import MINUTE
from wattfold.sources.inputs import stream_input
from wattfold.sources.ledger import StateTable
from wattfold.sources.store import Store
from wattfold.sources.table import (
    UNDATED_PARTITION,
    TableLayout,
    ProgressMarker,
    get_earliest_partition,
)
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
)


class ReadingGapStream:
    """Track intervals longer than `threshold_seconds` in which a meter sent no readings.

    The state table holds only these gaps, plus the unbounded ones before each meter's first reading
    and after its last. A new reading can only split or shorten a gap, so readings are not stored.
    Gaps are partitioned by end date. Each micro-batch updates only the gaps of its own meters, in
    partitions on or after the date of its earliest reading.
    """

    name = "silences"

    def __init__(self, store: Store, threshold_seconds: int = MINUTE):
        self.store = store
        self.threshold = threshold_seconds
        self.gaps = StateTable(
            store,
            self.name,
            TableLayout("resumed_at", order_by=("meter_id",)),
            "meter_id string, last_seen timestamp, resumed_at timestamp",
        )

    def start(
        self, readings: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        reading_keys = readings.select(METER_TS_KEYS)
        return start_stream(self.store, self.name, reading_keys, self._write, trigger)

    def read(self) -> DataFrame:
        """Return the gaps detected so far.

        An open gap has a null `resumed_at` and is measured up to the latest reading from any meter.
        """
        max_ts = self.gaps.read([UNDATED_PARTITION]).agg(F.max("last_seen")).scalar()
        duration = seconds_between("last_seen", F.coalesce("resumed_at", max_ts))
        gaps = self.gaps.read().withColumn("silent_seconds", duration)
        return gaps.filter(F.col("silent_seconds") > self.threshold)

    def _write(self, readings: DataFrame, marker: ProgressMarker) -> None:
        if first_day := get_earliest_partition(readings):
            meters = readings.select(METER_KEYS)
            days = self.gaps.table.days(since=first_day)
            self.gaps.revise(
                meters, days, lambda gaps: self._narrow(gaps, readings), marker
            )

    def _narrow(self, gaps: DataFrame, readings: DataFrame) -> DataFrame:
        # Sweep in reverse time order: +1 opens an active interval and -1 closes it.
        active_intervals = aggregate_time_buckets(readings, METER_KEYS, self.threshold)
        boundaries = union_by_name(
            boundary_events(gaps, METER_KEYS, "last_seen", "resumed_at", "step"),
            boundary_events(
                active_intervals, METER_KEYS, "last_ts", "first_ts", "step"
            ),
        )
        aggs = {"activity": (F.sum, F.col("step")), "resumed_at": (F.min, F.col("ts"))}
        is_open_or_long = F.isnull("resumed_at") | (
            seconds_between("ts", "resumed_at") > self.threshold
        )
        gaps_after_readings = (
            running(
                boundaries,
                METER_KEYS,
                aggs,
                order=["ts", "step"],
                backward=True,
                strict=True,
            )
            .filter((F.zeroifnull("activity") == 0) & is_open_or_long)
            .withColumnRenamed("ts", "last_seen")
        )
        leading_gaps = (
            boundaries.groupBy(METER_KEYS)
            .agg(*build_agg_exprs(aggs))
            .filter(F.col("activity") == 0)
        )
        return union_by_name(gaps_after_readings, leading_gaps).select(
            "meter_id", "last_seen", "resumed_at"
        )


def run_stream_silent_meters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return the reading gaps longer than one minute."""
    job = ReadingGapStream(Store.open(spark, store_dir))
    job.start(stream_input(spark, data_dir, "meter_telemetry"), AVAILABLE_NOW_TRIGGER)
    return job.read()
