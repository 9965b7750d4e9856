"""Confirm reported faults using the meter's voltage readings in a time window around each fault."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.functions.electrical import is_abnormal_voltage
from wattfold.functions.temporal import add_seconds
from wattfold.operators.frames import union_by_name, time_range
from wattfold.operators.intervals import aggregate_within_radius
from wattfold.operators.ordered import build_merge_agg_exprs
from wattfold.plans.meters.outages import (
    METER_KEYS,
    METER_TS_KEYS,
    filter_events_by_type,
)
from wattfold.session import execute_concurrently
from wattfold.settings import FAULT
from wattfold.sources.inputs import stream_input
from wattfold.sources.schemas import TELEMETRY
from wattfold.sources.store import Store
from wattfold.sources.table import (
    TableLayout,
    ProgressMarker,
    day_partition,
    collect_day_partitions,
)
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_meter_streams,
)

FAULT_WINDOW_RADIUS_SECONDS = 30


class FaultVoltageStream:
    """Compute the meter's reading count and voltage range in a window around each distinct fault.

    Faults and readings may arrive in either order. New readings update the aggregates of known
    faults, and new faults are joined to previously stored readings, so each (fault, reading) pair
    is counted exactly once.
    """

    name = "fault_voltage"

    def __init__(self, store: Store, radius_seconds: int = FAULT_WINDOW_RADIUS_SECONDS):
        self.store = store
        self.radius = radius_seconds
        self.voltages = store.state(
            f"{self.name}_readings",
            TELEMETRY.layout,
            "ts timestamp, meter_id string, voltage_v double",
        )
        self.table = store.mart(
            self.name,
            TableLayout("fault_ts", order_by=("meter_id",)),
            "meter_id string, fault_ts timestamp, readings bigint, min_voltage_v double,"
            " max_voltage_v double, is_confirmed boolean",
        )

    def start(
        self, readings: DataFrame, events: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        voltages = readings.select(*METER_TS_KEYS, "voltage_v")
        faults = filter_events_by_type(events, FAULT)
        return start_meter_streams(
            self.store, self.name, voltages, faults, self._write, trigger
        )

    def read(self) -> DataFrame:
        """Return the faults and their voltage statistics as of the latest batch."""
        return self.table.read()

    def _write(
        self, readings: DataFrame, faults: DataFrame, mark: ProgressMarker
    ) -> None:
        def update_fault_stats() -> None:
            days = self._days_in_reach(union_by_name(readings, faults))
            self.table.rewrite(
                days, lambda existing: self._revised(existing, faults, readings), mark
            )

        # Commit the readings last so that a retried batch does not double-count its own readings.
        staged, _ = execute_concurrently(
            self.store.spark, lambda: self.voltages.stage(readings), update_fault_stats
        )
        self.voltages.append(staged, mark)

    def _revised(
        self, existing: DataFrame, faults: DataFrame, readings: DataFrame
    ) -> DataFrame:
        agg_specs = {
            "readings": (F.sum, F.lit(1)),
            "min_voltage_v": (F.min, F.col("voltage_v")),
            "max_voltage_v": (F.max, F.col("voltage_v")),
        }
        known_faults = existing.withColumnRenamed("fault_ts", "ts")
        new_faults = (
            faults.select(METER_TS_KEYS)
            .distinct()
            .join(known_faults, METER_TS_KEYS, "anti")
        )
        partial_aggs = [
            known_faults,
            aggregate_within_radius(
                union_by_name(known_faults, new_faults),
                readings,
                METER_KEYS,
                self.radius,
                agg_specs,
            ),
        ]
        if self.voltages.exists():
            min_ts, max_ts = time_range(faults)
            in_range = F.col("ts").between(
                add_seconds(min_ts, -self.radius), add_seconds(max_ts, self.radius)
            )
            stored_readings = self.voltages.read(self._days_in_reach(faults)).filter(
                in_range
            )
            partial_aggs.append(
                aggregate_within_radius(
                    new_faults, stored_readings, METER_KEYS, self.radius, agg_specs
                )
            )

        min_voltage = F.col("min_voltage_v")
        max_voltage = F.col("max_voltage_v")
        return (
            union_by_name(*partial_aggs)
            .groupBy("meter_id", F.col("ts").alias("fault_ts"))
            .agg(*build_merge_agg_exprs(agg_specs))
            .withColumn(
                "is_confirmed",
                is_abnormal_voltage(min_voltage) | is_abnormal_voltage(max_voltage),
            )
            .fillna({"readings": 0, "is_confirmed": False})
        )

    def _days_in_reach(self, df: DataFrame) -> set[str]:
        boundary_days = (
            day_partition(add_seconds("ts", seconds))
            for seconds in (-self.radius, self.radius)
        )
        return collect_day_partitions(df, F.explode(F.array(*boundary_days)))


def run_stream_fault_voltage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all available readings and events and return each fault's voltage statistics."""
    job = FaultVoltageStream(Store.open(spark, store_dir))
    readings = stream_input(spark, data_dir, "meter_telemetry")
    job.start(
        readings, stream_input(spark, data_dir, "meter_events"), AVAILABLE_NOW_TRIGGER
    )
    return job.read()
