"""Models of household demand as a function of temperature, per city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import cooling_degrees
from wattfold.operators.series import series_window
from wattfold.plans.marts.demand_weather import hourly_city_demand
from wattfold.plans.weather.hourly import (
    CITY_HOUR_KEYS,
    group_by_city_hour,
    hourly_city_temps,
)
from wattfold.sources.inputs import read_inputs

BAND_WIDTH_F = 5
# Round mean temperatures so floating-point error cannot change a band or add spurious variance.
_DECIMALS = 6


def demand_temperature_curve(
    telemetry: DataFrame, weather: DataFrame, band_width_f: int = BAND_WIDTH_F
) -> DataFrame:
    """Compute mean power per city and Fahrenheit band, excluding readings with no temperature."""
    fahrenheit = F.round(F.col("temp_c") * 9 / 5 + 32, _DECIMALS)
    band = (F.floor(fahrenheit / band_width_f) * band_width_f).cast("int")
    return (
        hourly_city_demand(telemetry)
        .join(hourly_city_temps(weather), CITY_HOUR_KEYS)
        .groupBy("city", band.alias("band_f"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("readings").alias("readings"),
            (F.sum("power_sum") / F.sum("readings")).alias("avg_power_kw"),
        )
    )


def fit_cooling_response(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of power on cooling degrees per city and report R-squared.

    Readings in the same city and hour share a temperature, so their count, mean and variance are
    sufficient statistics for the fit. This avoids shuffling raw readings.
    """
    hourly_stats = group_by_city_hour(telemetry).agg(
        F.count("*").alias("readings"),
        F.avg("power_kw").alias("power"),
        F.var_pop("power_kw").alias("variance"),
        F.min("power_kw").alias("low"),
        F.max("power_kw").alias("high"),
    )
    weight = F.col("readings")
    city_window = series_window("city")

    def demean(name: str) -> Column:
        return F.col(name) - F.sum(weight * F.col(name)).over(city_window) / F.sum(
            weight
        ).over(city_window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    dx, dy = F.col("dx"), F.col("dy")
    slope = F.when(
        F.min("degrees") < F.max("degrees"),
        F.try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx)),
    )
    r_squared = F.try_divide(
        slope * weighted_mean(dx * dy), weighted_mean(F.col("variance") + dy * dy)
    )
    return (
        hourly_stats.join(hourly_city_temps(weather), CITY_HOUR_KEYS)
        .withColumn("degrees", F.round(cooling_degrees(F.col("temp_c")), _DECIMALS))
        .withColumns({"dx": demean("degrees"), "dy": demean("power")})
        .groupBy("city")
        .agg(
            F.sum(weight).alias("readings"),
            (
                weighted_mean(F.col("power")) - slope * weighted_mean(F.col("degrees"))
            ).alias("base_kw"),
            slope.alias("cooling_kw_per_c"),
            F.when(F.min("low") < F.max("high"), r_squared).alias("r_squared"),
        )
    )


def run_demand_temperature_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean household demand by temperature band."""
    return demand_temperature_curve(
        *read_inputs(spark, data_dir, "meter_telemetry", "weather")
    )


def run_fit_cooling_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's base load and additional demand per cooling degree."""
    return fit_cooling_response(
        *read_inputs(spark, data_dir, "meter_telemetry", "weather")
    )
