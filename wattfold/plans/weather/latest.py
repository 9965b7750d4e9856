"""Latest temperature lookups by city."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join
from wattfold.operators.ranking import latest_per_key
from wattfold.settings import DEFAULT_TEMP_C
from wattfold.sources.inputs import read_inputs


def latest_temps(weather: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return (city, latest_ts, latest_temp_c) from each city's latest weather row.

    The temperature may be null. Forecasts are included unless the `as_of` cutoff excludes them.
    """
    latest_df = latest_per_key(
        weather.select("city", "ts", "temperature_c"), ["city"], as_of=as_of
    )
    return latest_df.toDF("city", "latest_ts", "latest_temp_c")


def with_latest_temp(
    df: DataFrame, latest_df: DataFrame, default_c: float = DEFAULT_TEMP_C
) -> DataFrame:
    """Left join the output of `latest_temps` on `city` and add `temp_c`, `default_c` if null."""
    joined_df = lookup_join(df, latest_df, ["city"], "left")
    return joined_df.withColumn("temp_c", F.coalesce("latest_temp_c", F.lit(default_c)))


def city_temps(
    cities: DataFrame,
    weather: DataFrame,
    default_c: float = DEFAULT_TEMP_C,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per city in `cities` with its latest temperature."""
    return with_latest_temp(
        cities.select("city"), latest_temps(weather, as_of), default_c
    )


def run_city_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest temperature, using the default where it is missing."""
    return city_temps(*read_inputs(spark, data_dir, "cities", "weather"))
