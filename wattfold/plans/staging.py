"""Staging views: raw tables cast to analysis types, with ingestion metadata columns dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import strain_ratio
from wattfold.functions.temporal import time_bucket
from wattfold.sources.inputs import read_input


def _cast_columns(
    string_cols: tuple[str, ...], numeric_cols: tuple[str, ...] = ()
) -> list[Column]:
    return [
        F.col("ts").cast("timestamp"),
        *(F.col(name).cast("string") for name in string_cols),
        *(F.col(name).cast("double") for name in numeric_cols),
    ]


def stg_grid_conditions(raw: DataFrame) -> DataFrame:
    """Cast the grid condition columns and add `strain_ratio`."""
    typed_df = raw.select(
        _cast_columns(("region",), ("load_mw", "capacity_mw", "wind_mw", "solar_mw"))
    )
    return typed_df.withColumn("strain_ratio", strain_ratio())


def stg_weather(raw: DataFrame) -> DataFrame:
    """Cast the weather columns, keeping both observations and forecasts."""
    return raw.select(
        _cast_columns(("city",), ("temperature_c", "humidity_pct", "wind_speed_kmh"))
    )


def stg_meter_telemetry(raw: DataFrame) -> DataFrame:
    """Cast the meter reading columns and add the 5-minute time `bucket`."""
    typed_df = raw.select(
        _cast_columns(("meter_id", "city"), ("power_kw", "voltage_v"))
    )
    return typed_df.withColumn("bucket", time_bucket("ts"))


def stg_meter_events(raw: DataFrame) -> DataFrame:
    """Cast the meter lifecycle event columns, keeping rows with unknown event types."""
    return raw.select(_cast_columns(("meter_id", "event_type", "detail")))


def _publish(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def run_stg_grid_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temporary view `stg_grid_conditions`."""
    raw = read_input(spark, data_dir, "grid_conditions")
    return _publish(stg_grid_conditions(raw), "stg_grid_conditions")


def run_stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temporary view `stg_weather`."""
    return _publish(stg_weather(read_input(spark, data_dir, "weather")), "stg_weather")


def run_stg_meter_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temporary view `stg_meter_telemetry`."""
    raw = read_input(spark, data_dir, "meter_telemetry")
    return _publish(stg_meter_telemetry(raw), "stg_meter_telemetry")


def run_stg_meter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the temporary view `stg_meter_events`."""
    raw = read_input(spark, data_dir, "meter_events")
    return _publish(stg_meter_events(raw), "stg_meter_events")
