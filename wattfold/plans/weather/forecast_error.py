"""Forecast error metrics. The raw table keeps each hour's first version, often a forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import seconds_between
from wattfold.operators.frames import lookup_join
from wattfold.operators.ranking import last_per_key
from wattfold.session import truncate_lineage
from wattfold.settings import HOUR
from wattfold.sources.inputs import read_inputs
from wattfold.sources.weather_payloads import VERSION_ORDER, parse_weather

LEAD_STEP_HOURS = 6


def weather_forecast_error(
    versions: DataFrame, step_hours: int = LEAD_STEP_HOURS
) -> DataFrame:
    """Compute the bias, MAE and RMSE of temperature forecasts by lead time.

    `versions` is the output of `parse_weather`. A temperature fetched before its `ts` is a
    forecast. The latest one fetched at or after `ts` is used as the observed value.
    """
    temps = truncate_lineage(
        versions.filter(F.isnotnull("temperature_c")).select(
            "city", "ts", *VERSION_ORDER, "temperature_c"
        )
    )
    is_forecast = F.col("fetched_at") < F.col("ts")
    observations = last_per_key(
        temps.filter(~is_forecast), ["city", "ts"], VERSION_ORDER
    ).select("city", "ts", F.col("temperature_c").alias("observed_c"))
    lead_bucket = F.floor(seconds_between("fetched_at", "ts") / (step_hours * HOUR))
    error = F.col("temperature_c") - F.col("observed_c")
    return (
        lookup_join(temps.filter(is_forecast), observations, ["city", "ts"])
        .groupBy((lead_bucket * step_hours).cast("int").alias("lead_hours"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias_c"),
            F.avg(F.abs(error)).alias("mae_c"),
            F.sqrt(F.avg(error * error)).alias("rmse_c"),
        )
    )


def run_weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error by lead time from the landed weather payloads."""
    payloads, cities = read_inputs(spark, data_dir, "weather_payloads", "cities")
    return weather_forecast_error(parse_weather(payloads, cities))
