"""Aggregate 5-second power readings into compact tables for retention and billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_day,
)
from wattfold.operators.ordered import aggregate_by_timestamp
from wattfold.plans.meters.outages import METER_KEYS
from wattfold.settings import HOUR, MAX_READING_GAP_SECONDS, REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_input
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


def downsample_telemetry(telemetry: DataFrame) -> DataFrame:
    """Compute the count and avg/min/max power and voltage per meter, city and 5-minute bucket."""
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max}
    return telemetry.groupBy("meter_id", "city", time_bucket("ts").alias("bucket")).agg(
        F.count("*").alias("readings"),
        *(
            agg_func(measure).alias(f"{name}_{measure}")
            for measure in ("power_kw", "voltage_v")
            for name, agg_func in agg_funcs.items()
        ),
    )


def meter_energy_daily(
    telemetry: DataFrame,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
    max_gap_seconds: float = MAX_READING_GAP_SECONDS,
) -> DataFrame:
    """Compute imported energy, exported energy and time covered per meter and UTC day.

    The mean power at each timestamp is held until the meter's next timestamp, or for one interval
    if the gap exceeds `max_gap_seconds`, so data gaps and duplicate rows do not inflate the totals.
    """
    agg_specs = {"power_sum": (F.sum, F.col("power_kw")), "copies": (F.sum, F.lit(1))}
    gap_micros = micros_between("ts", "next_ts")
    duration_micros = F.when(
        gap_micros <= max_gap_seconds * MICROS_PER_SECOND, gap_micros
    ).otherwise(round(interval_seconds * MICROS_PER_SECOND))
    kwh = (
        F.col("power_sum")
        / F.col("copies")
        * duration_micros
        / (HOUR * MICROS_PER_SECOND)
    )
    return (
        aggregate_by_timestamp(telemetry, METER_KEYS, agg_specs)
        .groupBy("meter_id", utc_day("ts").alias("day"))
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            F.sum(F.when(kwh > 0, kwh).otherwise(0.0)).alias("import_kwh"),
            F.sum(F.when(kwh < 0, -kwh).otherwise(0.0)).alias("export_kwh"),
        )
    )


def run_downsample_telemetry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the 5-minute table `meter_buckets` and return it."""
    buckets = downsample_telemetry(read_input(spark, data_dir, "meter_telemetry"))
    layout = TableLayout("bucket", order_by=("meter_id",))
    return Store.open(spark, store_dir).materialize("meter_buckets", buckets, layout)


def run_meter_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily imported and exported energy per meter."""
    return meter_energy_daily(read_input(spark, data_dir, "meter_telemetry"))
