"""Weather aggregated to an hourly grain for joins with demand and strain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattfold.functions.temporal import time_bucket
from wattfold.operators.frames import lookup_join
from wattfold.settings import HOUR

CITY_HOUR_KEYS = ["city", "hour"]
REGION_HOUR_KEYS = ["region", "hour"]


def truncate_to_hour(ts_col: str = "ts") -> Column:
    """Truncate a timestamp to the start of its UTC hour, aliased as `hour`."""
    return time_bucket(ts_col, HOUR).alias("hour")


def group_by_city_hour(df: DataFrame) -> GroupedData:
    """Group rows by `city` and `hour`."""
    return df.groupBy("city", truncate_to_hour())


def with_region(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `region` by joining on `city`. Rows with an unknown city are dropped."""
    return lookup_join(df, cities.select("city", "region"), ["city"])


def hourly_city_temps(weather: DataFrame) -> DataFrame:
    """Average the non-null temperatures per city and hour as `temp_c`."""
    non_null_df = weather.filter(F.isnotnull("temperature_c"))
    return group_by_city_hour(non_null_df).agg(F.avg("temperature_c").alias("temp_c"))


def hourly_region_weather(
    weather: DataFrame,
    cities: DataFrame,
    measure_cols: Sequence[str] = ("temperature_c",),
) -> DataFrame:
    """Average `measure_cols` over all weather rows in each region and hour."""
    return (
        with_region(weather, cities)
        .groupBy("region", truncate_to_hour())
        .agg(*(F.avg(name).alias(name) for name in measure_cols))
    )
