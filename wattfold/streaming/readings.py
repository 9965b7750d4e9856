"""Streaming jobs that enrich and deduplicate meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.operators.frames import union_by_name
from wattfold.operators.ranking import latest_per_key
from wattfold.plans.meters.outages import METER_TS_KEYS
from wattfold.plans.weather.latest import latest_temps, with_latest_temp
from wattfold.session import cached
from wattfold.sources.arrivals import ArrivalTracker
from wattfold.sources.inputs import stream_input
from wattfold.sources.schemas import READING_COLUMN_NAMES, READING_SCHEMA, TELEMETRY
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout, ProgressMarker
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    LookupLoader,
    Trigger,
    start_stream,
)


def newest_weather(store: Store, data_dir: str) -> DataFrame:
    """Return the latest weather row per city. The result is persisted, so only new input is read."""
    name = "newest_weather"
    table = store.state(
        name, TableLayout(), "city string, ts timestamp, temperature_c double"
    )
    for batch in ArrivalTracker(store, name, data_dir, ["weather"]).after(
        table.position(name)
    ):

        def merge_batch(existing: DataFrame) -> DataFrame:
            combined = union_by_name(
                existing.filter(F.lit(not batch.starts_over)), *batch.frames
            )
            return latest_per_key(combined.select(existing.columns), ["city"])

        table.rewrite(table.days(), merge_batch, ProgressMarker(name, batch.number))
    return table.read()


class LatestTempStream:
    """Enrich each reading with its city's latest known temperature at processing time."""

    name = "readings_with_temp"

    def __init__(self, store: Store):
        self.store = store
        schema = f"{READING_SCHEMA}, temp_c double, is_default boolean"
        self.table = store.mart(self.name, TELEMETRY.layout, schema)

    def start(
        self,
        readings: DataFrame,
        load_weather: LookupLoader,
        trigger: Trigger = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the stream. Every batch scans `load_weather()`; see `newest_weather`."""

        def write_batch(batch: DataFrame, marker: ProgressMarker) -> None:
            with cached(latest_temps(load_weather())) as temp_lookup:
                # Materialize the lookup so Spark knows its size and broadcasts it if small enough.
                temp_lookup.count()
                enriched = with_latest_temp(batch, temp_lookup)
                is_default = F.isnull("latest_temp_c")
                self.table.append(enriched.withColumn("is_default", is_default), marker)

        return start_stream(
            self.store,
            self.name,
            readings.select(READING_COLUMN_NAMES),
            write_batch,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return all enriched readings processed so far."""
        return self.table.read()


class DistinctReadingsStream:
    """Deduplicate readings, regardless of how late a duplicate arrives.

    Each micro-batch is deduplicated against the target table. `dropDuplicates` without a watermark
    would keep a second copy of the entire table in the state store.
    """

    name = "distinct_readings"

    def __init__(self, store: Store):
        self.store = store
        self.table = store.mart(self.name, TELEMETRY.layout, READING_SCHEMA)

    def start(
        self, readings: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""

        def write_batch(batch: DataFrame, _: ProgressMarker) -> None:
            self.table.insert_if_absent(
                batch, READING_COLUMN_NAMES, probe=METER_TS_KEYS
            )

        return start_stream(
            self.store,
            self.name,
            readings.select(READING_COLUMN_NAMES),
            write_batch,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return all distinct readings processed so far."""
        return self.table.read()


def run_stream_with_latest_temp(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return each with its city's latest temperature."""
    job = LatestTempStream(Store.open(spark, store_dir))
    readings = stream_input(spark, data_dir, "meter_telemetry")
    job.start(
        readings, lambda: newest_weather(job.store, data_dir), AVAILABLE_NOW_TRIGGER
    )
    return job.read()


def run_stream_distinct_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return the deduplicated result."""
    job = DistinctReadingsStream(Store.open(spark, store_dir))
    job.start(stream_input(spark, data_dir, "meter_telemetry"), AVAILABLE_NOW_TRIGGER)
    return job.read()
