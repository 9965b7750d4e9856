"""Streaming jobs that maintain the grid strain, demand weather and meter health marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattfold.functions.temporal import add_seconds
from wattfold.operators.frames import time_range
from wattfold.plans.marts.definition import Mart
from wattfold.plans.marts.demand_weather import (
    DEMAND_WEATHER,
    hourly_city_demand,
    hourly_temp_totals,
)
from wattfold.plans.marts.grid_strain import GRID_STRAIN, statewide_temp, strain_buckets
from wattfold.plans.marts.incremental import IncrementalMeterHealth
from wattfold.session import cached
from wattfold.settings import HOUR
from wattfold.sources.inputs import read_input, stream_input
from wattfold.sources.store import Store
from wattfold.sources.table import ProgressMarker
from wattfold.streaming.runner import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    LookupLoader,
    Trigger,
    start_meter_streams,
    start_stream,
)


class _WeatherMartStream:
    """Base job that aggregates in Spark's state store and upserts changed keys per micro-batch."""

    mart: Mart
    fact_totals: Callable[[DataFrame], DataFrame]
    temp_totals: Callable[[DataFrame], DataFrame]

    def __init__(self, store: Store):
        self.store = store
        self.name = f"streamed_{self.mart.name}"
        self.table = store.mart(self.name, self.mart.layout, self.mart.columns)

    def start(
        self,
        facts: DataFrame,
        load_weather: LookupLoader,
        trigger: Trigger = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the stream. A key's weather is refreshed only when its facts change."""
        keys = list(self.mart.keys)

        def write_batch(batch: DataFrame, _: ProgressMarker) -> None:
            with cached(batch) as updates:
                min_ts, max_ts = time_range(updates, keys[0])
                weather = load_weather().filter(
                    F.col("ts").between(min_ts, add_seconds(max_ts, HOUR))
                )
                totals = updates.join(self.temp_totals(weather), keys, "left")
                self.table.upsert(self.mart.finish(totals), keys)

        stream = self.fact_totals(facts)
        return start_stream(
            self.store, self.name, stream, write_batch, trigger, "update"
        )

    def read(self) -> DataFrame:
        """Return the mart as of the latest micro-batch."""
        return self.table.read()


class GridStrainStream(_WeatherMartStream):
    """Maintain `fct_grid_strain` from a stream of grid conditions."""

    mart = GRID_STRAIN
    fact_totals = staticmethod(strain_buckets)
    temp_totals = staticmethod(statewide_temp)


class DemandWeatherStream(_WeatherMartStream):
    """Maintain `fct_demand_weather` from a stream of readings."""

    mart = DEMAND_WEATHER
    fact_totals = staticmethod(hourly_city_demand)
    temp_totals = staticmethod(hourly_temp_totals)


class MeterHealthStream(IncrementalMeterHealth):
    """Maintain `fct_meter_health` by merging each micro-batch of readings and events."""

    def __init__(self, store: Store):
        super().__init__(store, f"streamed_{self.mart.name}")

    def start(
        self, readings: DataFrame, events: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the stream."""
        reading_keys = readings.select("ts", "meter_id")
        return start_meter_streams(
            self.store, self.name, reading_keys, events, self.merge, trigger
        )


def run_stream_grid_strain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available grid conditions into the grid strain mart and return it."""
    job = GridStrainStream(Store.open(spark, store_dir))
    grid = stream_input(spark, data_dir, "grid_conditions")
    job.start(
        grid, lambda: read_input(spark, data_dir, "weather"), AVAILABLE_NOW_TRIGGER
    )
    return job.read()


def run_stream_demand_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings into the demand weather mart and return it."""
    job = DemandWeatherStream(Store.open(spark, store_dir))
    readings = stream_input(spark, data_dir, "meter_telemetry")
    job.start(
        readings, lambda: read_input(spark, data_dir, "weather"), AVAILABLE_NOW_TRIGGER
    )
    return job.read()


def run_stream_meter_health(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and events into the meter health mart and return it."""
    job = MeterHealthStream(Store.open(spark, store_dir))
    readings = stream_input(spark, data_dir, "meter_telemetry")
    job.start(
        readings, stream_input(spark, data_dir, "meter_events"), AVAILABLE_NOW_TRIGGER
    )
    return job.read()
