"""Routine refresh of the grid and weather sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import union_by_name
from wattfold.plans.ingest.grid import GRID_INPUTS, ingest_grid
from wattfold.plans.ingest.history import open_store_with_history
from wattfold.plans.ingest.load import Load
from wattfold.plans.ingest.weather import WEATHER_INPUTS, ingest_weather
from wattfold.settings import LOOKBACK_HOURS
from wattfold.sources.inputs import read_inputs
from wattfold.sources.schemas import GRID, WEATHER
from wattfold.sources.store import Store


def refresh_sources(
    store: Store, data_dir: str, hours: float | None = LOOKBACK_HOURS
) -> list[Load]:
    """Ingest the landed grid data from `data_dir`, followed by the weather data.

    Each ingest commits independently and skips existing keys, so an interrupted refresh is safe to
    rerun.
    """
    return [
        ingest_grid(store, *read_inputs(store.spark, data_dir, *GRID_INPUTS), hours),
        ingest_weather(store, *read_inputs(store.spark, data_dir, *WEATHER_INPUTS)),
    ]


def run_refresh_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Refresh `runs` times and return row counts per run and table; only the first run inserts."""
    store = open_store_with_history(spark, data_dir, store_dir, GRID, WEATHER)
    reports = [
        load_result.counts().select(F.lit(run).alias("run"), "*")
        for run in range(1, runs + 1)
        for load_result in refresh_sources(store, data_dir)
    ]
    return union_by_name(*reports)
