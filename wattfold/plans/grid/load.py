"""Regional load time series: trailing windows, gap filling, daily summaries and ramps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import local_day, seconds_between, time_bucket, utc_day
from wattfold.operators.ranking import top_per_key, trailing_hours
from wattfold.operators.series import (
    bucket_means,
    last_bucket_before_next,
    time_spine,
    lag_by_time,
    series_window,
)
from wattfold.settings import (
    BUCKET_SECONDS,
    HOUR,
    LOOKBACK_HOURS,
    LOCAL_ZONE,
    MAX_GRID_GAP_SECONDS,
)
from wattfold.sources.inputs import read_input

RAMPS_PER_DAY = 3


def fill_grid_gaps(
    grid: DataFrame, max_gap_seconds: int = MAX_GRID_GAP_SECONDS
) -> DataFrame:
    """Return a load row for every bucket from each region's first measurement to its last.

    `source` is `measured`, `interpolated` (linearly, between buckets at most
    `max_gap_seconds` apart) or `missing`.
    """
    window = series_window("region").orderBy("ts")
    measured_df = (
        bucket_means(grid, ["region"], ["load_mw"])
        .filter(F.isnotnull("load_mw"))
        .withColumns(
            {
                "gap": seconds_between("ts", F.lead("ts").over(window)),
                "rise": F.lead("load_mw").over(window) - F.col("load_mw"),
                "until": last_bucket_before_next(["region"], "ts"),
            }
        )
    )
    is_measured = F.col("bucket") == F.col("ts")
    is_short_gap = F.col("gap") <= max_gap_seconds
    interpolated_mw = F.col("load_mw") + F.col("rise") * seconds_between(
        "ts", "bucket"
    ) / F.col("gap")
    source = (
        F.when(is_measured, "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return time_spine(measured_df, "ts", "until", "bucket").select(
        "region",
        "bucket",
        F.when(is_measured, F.col("load_mw"))
        .when(is_short_gap, interpolated_mw)
        .alias("load_mw"),
        source.alias("source"),
    )


def daily_grid_summary(grid: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Compute energy, peak load, minimum reserve and renewable share per region and local day.

    NaN loads are ignored and gaps add no energy. The share uses only rows with both wind and solar.
    """
    load = F.col("load_mw")
    renewable = F.col("wind_mw") + F.col("solar_mw")
    buckets = (
        grid.filter(~F.isnan(load))
        .groupBy("region", time_bucket("ts").alias("bucket"))
        .agg(
            F.avg(load).alias("load_mw"),
            F.min(F.nullifzero("capacity_mw") - load).alias("reserve_mw"),
            F.sum(renewable).alias("renewable_mw"),
            F.sum(F.when(renewable.isNotNull(), load)).alias("matched_load_mw"),
        )
    )
    return buckets.groupBy("region", local_day("bucket", timezone).alias("day")).agg(
        F.count("*").alias("buckets"),
        (F.sum(load) / (HOUR / BUCKET_SECONDS)).alias("energy_mwh"),
        F.max(load).alias("peak_load_mw"),
        F.min(F.struct(-load, "bucket"))["bucket"].alias("peak_bucket"),
        F.min("reserve_mw").alias("min_reserve_mw"),
        F.try_divide(F.sum("renewable_mw"), F.sum("matched_load_mw")).alias(
            "renewable_share"
        ),
    )


def net_load_ramps(grid: DataFrame, top_n: int = RAMPS_PER_DAY) -> DataFrame:
    """Return the top one-hour ramps in net load (load minus wind and solar) per region and UTC day."""
    net_load = F.col("load_mw") - F.col("wind_mw") - F.col("solar_mw")
    ramp_mw = F.col("net_load_mw") - lag_by_time("net_load_mw", ["region"], "ts", HOUR)
    ramps = (
        bucket_means(
            grid.withColumn("net_load_mw", net_load), ["region"], ["net_load_mw"]
        )
        .withColumns(
            {
                "ramp_mw": F.round(ramp_mw, 3),
                "day": utc_day("ts"),
                "bucket": F.col("ts"),
            }
        )
        .filter(F.isnotnull("ramp_mw"))
    )
    top_ramps = top_per_key(
        ramps, ["region", "day"], [F.desc("ramp_mw"), "ts"], top_n, "ramp_rank"
    )
    return top_ramps.select(
        "region", "day", "ramp_rank", "bucket", "net_load_mw", "ramp_mw"
    )


def run_trailing_hours(
    spark: SparkSession, data_dir: str, hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Return the grid rows within `hours` of each region's latest timestamp."""
    grid = read_input(spark, data_dir, "grid_conditions").drop("ingested_at")
    return trailing_hours(grid, ["region"], hours)


def run_fill_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 5-minute load series per region, interpolating short gaps and flagging long ones."""
    return fill_grid_gaps(read_input(spark, data_dir, "grid_conditions"))


def run_daily_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grid metrics per region and local day."""
    return daily_grid_summary(read_input(spark, data_dir, "grid_conditions"))


def run_net_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest one-hour increases in net load per region and day."""
    return net_load_ramps(read_input(spark, data_dir, "grid_conditions"))
