"""Capacity planning: capacity estimate error, coincident peaks and battery storage sizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import strain_ratio
from wattfold.functions.numeric import at_least, is_outside_range
from wattfold.functions.temporal import local_day
from wattfold.operators.frames import lookup_join
from wattfold.operators.ranking import top_per_key
from wattfold.operators.series import bucket_means
from wattfold.operators.sessions import sessionize_buckets
from wattfold.settings import (
    BUCKET_SECONDS,
    CAPACITY_HEADROOM,
    CRITICAL_RATIO,
    HOUR,
    LOCAL_ZONE,
    VALID_RATIO_RANGE,
)
from wattfold.sources.inputs import read_input


def _load_and_capacity(grid: DataFrame) -> DataFrame:
    """Average load and capacity per region and bucket over rows with a valid strain ratio."""
    valid_df = grid.filter(
        ~is_outside_range(strain_ratio(), *VALID_RATIO_RANGE)
        & (F.col("capacity_mw") > 0)
    )
    return bucket_means(valid_df, ["region"], ["load_mw", "capacity_mw"])


def capacity_estimate_error(
    grid: DataFrame, timezone: str = LOCAL_ZONE, headroom: float = CAPACITY_HEADROOM
) -> DataFrame:
    """Compare the ingestion capacity estimate with stored capacity per region and local day.

    Strain based on the estimate never exceeds 1 / `headroom`, which is below the critical level, so
    `critical_buckets` counts the critical buckets that using the estimate would miss.
    """
    estimated_mw = F.max("load_mw") * headroom
    stored_mw = F.avg("capacity_mw")
    is_critical = at_least(F.col("load_mw") / F.col("capacity_mw"), CRITICAL_RATIO)
    return (
        _load_and_capacity(grid)
        .groupBy("region", local_day("ts", timezone).alias("day"))
        .agg(
            estimated_mw.alias("estimated_mw"),
            stored_mw.alias("stored_mw"),
            (estimated_mw / stored_mw - 1).alias("relative_error"),
            F.count_if(is_critical).alias("critical_buckets"),
        )
    )


def storage_requirements(
    grid: DataFrame, max_ratio: float = CRITICAL_RATIO
) -> DataFrame:
    """Compute the battery power and energy needed to cap each region's strain at `max_ratio`.

    A dispatch is a run of consecutive buckets above the cap. The battery is sized for the worst
    dispatch and assumed to recharge in between. Regions that never exceed the cap are omitted.
    """
    ratio = F.col("load_mw") / F.col("capacity_mw")
    excess_mw = F.col("load_mw") - F.col("capacity_mw") * max_ratio
    over_limit_df = _load_and_capacity(grid).filter(~at_least(F.lit(max_ratio), ratio))
    agg_specs = {
        "power_mw": (F.max, excess_mw),
        "energy_mwh": (F.sum, excess_mw * BUCKET_SECONDS / HOUR),
    }
    return (
        sessionize_buckets(over_limit_df, ["region"], "ts", agg_specs)
        .groupBy("region")
        .agg(
            F.count("*").alias("dispatches"),
            F.max("power_mw").alias("power_mw"),
            F.max("energy_mwh").alias("energy_mwh"),
            F.sum("energy_mwh").alias("discharged_mwh"),
        )
    )


def coincident_peaks(grid: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return each region's load and share at the system-wide peak for each day in `timezone`.

    Transmission is sized and billed by this coincident peak, not by individual regional peaks.
    """
    region_load = bucket_means(
        grid.filter(~F.isnan("load_mw")), ["region"], ["load_mw"]
    )
    system_load = region_load.groupBy(local_day("ts", timezone).alias("day"), "ts").agg(
        F.round(F.sum("load_mw"), 6).alias("system_mw")
    )
    daily_peaks = top_per_key(
        system_load, ["day"], [F.desc("system_mw"), "ts"], 1, "rank"
    )
    return lookup_join(region_load, daily_peaks, ["ts"]).select(
        "day",
        "region",
        F.col("ts").alias("peak_bucket"),
        "system_mw",
        "load_mw",
        F.try_divide("load_mw", "system_mw").alias("share"),
    )


def run_capacity_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare capacity estimated from the daily peak with the stored capacity."""
    return capacity_estimate_error(read_input(spark, data_dir, "grid_conditions"))


def run_storage_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battery storage each region needs to avoid critical strain."""
    return storage_requirements(read_input(spark, data_dir, "grid_conditions"))


def run_coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's contribution to the daily system-wide peak."""
    return coincident_peaks(read_input(spark, data_dir, "grid_conditions"))
