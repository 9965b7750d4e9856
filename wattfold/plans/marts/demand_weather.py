"""Mart of household demand and temperature per city and hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.identifiers import surrogate_key
from wattfold.plans.marts.definition import Mart
from wattfold.plans.weather.hourly import CITY_HOUR_KEYS, group_by_city_hour
from wattfold.sources.inputs import read_inputs
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


def hourly_city_demand(telemetry: DataFrame) -> DataFrame:
    """Count readings and sum their power per city and hour."""
    return group_by_city_hour(telemetry).agg(
        F.count("*").alias("readings"), F.sum("power_kw").alias("power_sum")
    )


def hourly_temp_totals(weather: DataFrame) -> DataFrame:
    """Count and sum non-null temperatures per city and hour."""
    return group_by_city_hour(weather).agg(
        F.count("temperature_c").alias("temp_rows"),
        F.sum("temperature_c").alias("temp_sum"),
    )


def join_hourly_weather(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join temperature totals to hourly demand. Both sides are aggregated before the join."""
    return demand.join(hourly_temp_totals(weather), CITY_HOUR_KEYS, "left")


def _measures() -> dict[str, Column]:
    return {
        "demand_weather_id": surrogate_key("hour", "city"),
        "avg_power_kw": F.try_divide("power_sum", "readings"),
        "avg_temp_c": F.try_divide("temp_sum", "temp_rows"),
    }


DEMAND_WEATHER = Mart(
    name="fct_demand_weather",
    columns=(
        "hour timestamp, city string, demand_weather_id string, avg_power_kw double,"
        " avg_temp_c double"
    ),
    keys=("hour", "city"),
    layout=TableLayout(day_of="hour", order_by=("city",)),
    folds=dict.fromkeys(("readings", "power_sum", "temp_rows", "temp_sum"), F.sum),
    fact_count="readings",
    measures=_measures,
)


def fct_demand_weather(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Return mean power per reading and mean temperature for each hour and city with readings.

    Hours without weather data are kept with a null temperature.
    """
    return DEMAND_WEATHER.finish(
        join_hourly_weather(hourly_city_demand(telemetry), weather)
    )


def run_fct_demand_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the demand mart, overwrite its table and return the result."""
    mart = fct_demand_weather(
        *read_inputs(spark, data_dir, "meter_telemetry", "weather")
    )
    return DEMAND_WEATHER.publish(Store.open(spark, store_dir), mart)
