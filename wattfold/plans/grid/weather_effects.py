"""Effects of weather and renewable output on regional strain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import cooling_degrees, strain_ratio
from wattfold.functions.numeric import differs_beyond_tolerance, nan_to_null
from wattfold.operators.series import series_window
from wattfold.plans.weather.hourly import (
    REGION_HOUR_KEYS,
    truncate_to_hour,
    hourly_region_weather,
)
from wattfold.sources.inputs import read_inputs

GRID_FACTORS = ("wind_mw", "solar_mw")
WEATHER_FACTORS = ("temperature_c", "humidity_pct", "wind_speed_kmh")
MIN_CORRELATION_HOURS = 3


def hourly_conditions(
    grid: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Average strain and each factor per region and hour, omitting hours with null strain."""
    return (
        grid.groupBy("region", truncate_to_hour())
        .agg(
            F.avg(nan_to_null(strain_ratio())).alias("strain_ratio"),
            *(F.avg(name).alias(name) for name in GRID_FACTORS),
        )
        .filter(F.isnotnull("strain_ratio"))
        .join(
            hourly_region_weather(weather, cities, WEATHER_FACTORS),
            REGION_HOUR_KEYS,
            "left",
        )
    )


def strain_drivers(grid: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the correlation with hourly strain and the least-squares slope per region and factor.

    Both are null if there are fewer than three overlapping hours or either series is constant.
    """
    x = F.col("value")
    y = F.when(x.isNotNull(), F.col("strain_ratio"))
    can_correlate = (
        (F.count(x) >= MIN_CORRELATION_HOURS)
        & differs_beyond_tolerance(F.min(x), F.max(x))
        & differs_beyond_tolerance(F.min(y), F.max(y))
    )
    covariance = F.when(can_correlate, F.covar_pop(x, y))
    return (
        hourly_conditions(grid, weather, cities)
        .unpivot(
            ["region", "strain_ratio"],
            [*GRID_FACTORS, *WEATHER_FACTORS],
            "driver",
            "value",
        )
        .groupBy("region", "driver")
        .agg(
            F.count(x).alias("hours"),
            F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y)).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(x)).alias("slope"),
        )
    )


def temperature_adjusted_strain(
    grid: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Subtract each region's estimated temperature effect from its hourly strain.

    `strain_per_c` is the least-squares slope of strain on cooling degrees, null if they never vary.
    """
    window = series_window("region")
    degrees = cooling_degrees(F.col("temp_c"))
    has_variance = differs_beyond_tolerance(
        F.min(degrees).over(window), F.max(degrees).over(window)
    )
    slope = F.regr_slope("strain_ratio", degrees).over(window)
    return (
        hourly_conditions(grid, weather, cities)
        .select(
            *REGION_HOUR_KEYS, "strain_ratio", F.col("temperature_c").alias("temp_c")
        )
        .withColumn("strain_per_c", F.when(has_variance, slope))
        .withColumn(
            "adjusted_ratio", F.col("strain_ratio") - F.col("strain_per_c") * degrees
        )
    )


def run_strain_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each region's strain with weather and with wind and solar output."""
    return strain_drivers(
        *read_inputs(spark, data_dir, "grid_conditions", "weather", "cities")
    )


def run_temperature_adjusted_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature-adjusted hourly strain for each region."""
    return temperature_adjusted_strain(
        *read_inputs(spark, data_dir, "grid_conditions", "weather", "cities")
    )
