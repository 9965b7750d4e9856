"""Mart of grid strain per 5-minute bucket, with the mean temperature over the next hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import classify_strain, strain_ratio
from wattfold.functions.temporal import add_seconds, time_bucket
from wattfold.operators.series import time_spine
from wattfold.plans.marts.definition import Mart
from wattfold.settings import BUCKET_SECONDS, CRITICAL_RATIO, ELEVATED_RATIO, HOUR
from wattfold.sources.inputs import read_inputs
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


def strain_buckets(grid: DataFrame) -> DataFrame:
    """Compute counts and sums of load and strain ratio per bucket, across all regions."""
    return grid.groupBy(time_bucket("ts").alias("bucket")).agg(
        F.count("*").alias("grid_rows"),
        F.sum("load_mw").alias("load_sum"),
        F.count(strain_ratio()).alias("ratio_rows"),
        F.sum(strain_ratio()).alias("ratio_sum"),
    )


def statewide_temp(weather: DataFrame) -> DataFrame:
    """Count and sum all cities' temperatures over the one-hour window starting at each bucket.

    To avoid a range join, weather is pre-aggregated to one row per bucket and then exploded to the
    twelve buckets whose lookahead window contains it.
    """
    bucket_temps = weather.groupBy(time_bucket("ts").alias("ts")).agg(
        F.count("temperature_c").alias("temp_rows"),
        F.sum("temperature_c").alias("temp_sum"),
    )
    return (
        time_spine(
            bucket_temps, add_seconds("ts", BUCKET_SECONDS - HOUR), "ts", "bucket"
        )
        .groupBy("bucket")
        .agg(F.sum("temp_rows").alias("temp_rows"), F.sum("temp_sum").alias("temp_sum"))
    )


def _measures(
    elevated: float = ELEVATED_RATIO, critical: float = CRITICAL_RATIO
) -> dict[str, Column]:
    ratio = F.try_divide("ratio_sum", "ratio_rows")
    return {
        "load_mw": F.try_divide("load_sum", "grid_rows"),
        "strain_ratio": ratio,
        "strain_level": classify_strain(ratio, elevated, critical),
        "statewide_temp_c": F.try_divide("temp_sum", "temp_rows"),
    }


GRID_STRAIN = Mart(
    name="fct_grid_strain",
    columns=(
        "bucket timestamp, load_mw double, strain_ratio double, strain_level string,"
        " statewide_temp_c double"
    ),
    keys=("bucket",),
    layout=TableLayout(order_by=("bucket",)),
    folds=dict.fromkeys(
        ("grid_rows", "load_sum", "ratio_rows", "ratio_sum", "temp_rows", "temp_sum"),
        F.sum,
    ),
    fact_count="grid_rows",
    measures=_measures,
)


def fct_grid_strain(
    grid: DataFrame,
    weather: DataFrame,
    elevated: float = ELEVATED_RATIO,
    critical: float = CRITICAL_RATIO,
) -> DataFrame:
    """Return mean load, mean strain ratio, strain level and temperature per bucket with grid rows.

    Regions are averaged, not summed. A NaN load propagates to its bucket, which is classified as
    critical to surface the bad data. Temperature is informational and does not affect the level.
    """
    aggregates = strain_buckets(grid).join(statewide_temp(weather), "bucket", "left")
    return GRID_STRAIN.finish(aggregates, elevated=elevated, critical=critical)


def run_fct_grid_strain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the strain mart, overwrite its table and return the result."""
    mart = fct_grid_strain(*read_inputs(spark, data_dir, "grid_conditions", "weather"))
    return GRID_STRAIN.publish(Store.open(spark, store_dir), mart)
