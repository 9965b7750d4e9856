"""Ingest feeds directly from the files that fetchers write to the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import union_by_name
from wattfold.plans.ingest.grid import ingest_grid
from wattfold.plans.ingest.weather import ingest_weather
from wattfold.session import execute_concurrently
from wattfold.settings import LOOKBACK_HOURS
from wattfold.sources.fuel_feed import FUEL_LINE_KEYS
from wattfold.sources.landing import LandingZone
from wattfold.sources.store import Store


def ingest_landed_files(
    store: Store,
    landing_dir: str,
    cities: DataFrame,
    hours: float | None = LOOKBACK_HOURS,
) -> DataFrame:
    """Ingest grid and weather data from a landing directory, as described in `sources.landing`.

    Returns incoming and inserted row counts per grid pull and weather payload. Misnamed files and
    malformed lines are quarantined. Existing keys are skipped, so it is safe to rerun on the same
    directory after an interruption or after more files have landed.
    """
    landing = LandingZone(store.spark, landing_dir)
    grid_inputs = landing.pulls(), landing.load_feed(), landing.fuel_feed()
    grid_result, weather_result, *_ = execute_concurrently(
        store.spark,
        lambda: ingest_grid(store, *grid_inputs, hours),
        lambda: ingest_weather(store, landing.weather_payloads(), cities),
        lambda: store.set_aside(
            "load_lines", landing.unreadable_load_lines(), FUEL_LINE_KEYS
        ),
        lambda: store.set_aside("landed_files", landing.misnamed_files(), ["path"]),
    )
    stats_by_feed = {
        "grid": grid_result.per_delivery("pull_id", "load_mw"),
        "weather": weather_result.per_delivery("payload_id", "temperature_c"),
    }
    return union_by_name(
        *(
            df.select(F.lit(feed).alias("feed"), "*")
            for feed, df in stats_by_feed.items()
        )
    )
