"""Regional grid strain: levels, thresholds and episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import classify_strain, strain_ratio
from wattfold.functions.numeric import at_least, nan_to_null
from wattfold.functions.temporal import add_seconds, time_bucket, utc_day
from wattfold.operators.series import series_window
from wattfold.operators.sessions import sessionize_buckets
from wattfold.settings import (
    BUCKET_SECONDS,
    CRITICAL_RATIO,
    ELEVATED_RATIO,
    NORMAL,
    STRAIN_LEVELS,
)
from wattfold.sources.inputs import read_input

REGION_BUCKET_KEYS = ["region", "bucket"]
# Candidate thresholds, as a percentage of capacity.
ELEVATED_CANDIDATES = (70, 75, 80)
CRITICAL_CANDIDATES = (85, 90, 95)


def region_strain_totals(grid: DataFrame) -> DataFrame:
    """Sum and count valid strain ratios per region and bucket, omitting buckets with none."""
    return (
        grid.withColumn("ratio", nan_to_null(strain_ratio()))
        .filter(F.isnotnull("ratio"))
        .groupBy("region", time_bucket("ts").alias("bucket"))
        .agg(F.sum("ratio").alias("ratio_sum"), F.count("*").alias("ratio_rows"))
    )


def strain_from_totals(totals: DataFrame) -> DataFrame:
    """Compute (region, bucket, strain_ratio) from the output of `region_strain_totals`."""
    ratio = F.col("ratio_sum") / F.col("ratio_rows")
    return totals.select(*REGION_BUCKET_KEYS, ratio.alias("strain_ratio"))


def region_strain(grid: DataFrame) -> DataFrame:
    """Average the strain ratio per region and bucket, ignoring NaN loads and invalid capacities."""
    return strain_from_totals(region_strain_totals(grid))


def level_changes(strain: DataFrame) -> DataFrame:
    """Return the `region_strain` buckets where the level changes. Each region starts at normal."""
    prev_level = F.lag("strain_level", default=NORMAL).over(
        series_window("region").orderBy("bucket")
    )
    return (
        strain.withColumn("strain_level", classify_strain(F.col("strain_ratio")))
        .select(
            *REGION_BUCKET_KEYS,
            prev_level.alias("previous_level"),
            "strain_level",
            "strain_ratio"
        )
        .filter(F.col("strain_level") != F.col("previous_level"))
    )


def strain_level_shares(grid: DataFrame) -> DataFrame:
    """Return the bucket count and share for each of the three levels per region and UTC day."""
    level = classify_strain(F.col("strain_ratio"))
    return (
        region_strain(grid)
        .groupBy("region", utc_day("bucket").alias("day"))
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(level == name).alias(name) for name in STRAIN_LEVELS)
        )
        .unpivot(
            ["region", "day", "total"], list(STRAIN_LEVELS), "strain_level", "buckets"
        )
        .withColumn("share", F.col("buckets") / F.col("total"))
        .drop("total")
    )


def strain_threshold_sweep(
    grid: DataFrame,
    elevated_pcts: Sequence[int] = ELEVATED_CANDIDATES,
    critical_pcts: Sequence[int] = CRITICAL_CANDIDATES,
) -> DataFrame:
    """Compute each region's strain level distribution for every pair of thresholds.

    A single pass counts the buckets at or above each threshold, and all pairs reuse those counts.
    """
    total = F.count("*")
    threshold_counts = {
        pct: F.count_if(at_least(F.col("strain_ratio"), pct / 100))
        for pct in (*elevated_pcts, *critical_pcts)
    }

    def build_shares(elevated_pct: int, critical_pct: int) -> Column:
        n_strained = threshold_counts[min(elevated_pct, critical_pct)]
        n_critical = threshold_counts[critical_pct]
        return F.struct(
            F.lit(elevated_pct).alias("elevated_pct"),
            F.lit(critical_pct).alias("critical_pct"),
            total.alias("buckets"),
            ((total - n_strained) / total).alias("normal_share"),
            ((n_strained - n_critical) / total).alias("elevated_share"),
            (n_critical / total).alias("critical_share"),
        )

    shares = F.array(
        *(build_shares(low, high) for low in elevated_pcts for high in critical_pcts)
    )
    region_shares = region_strain(grid).groupBy("region").agg(shares.alias("splits"))
    return region_shares.select("region", F.inline("splits"))


def strain_episodes(
    grid: DataFrame,
    elevated_ratio: float = ELEVATED_RATIO,
    critical_ratio: float = CRITICAL_RATIO,
) -> DataFrame:
    """Group each region's consecutive elevated or critical buckets into episodes with their peaks."""
    ratio = F.col("strain_ratio")
    agg_specs = {
        "buckets": (F.sum, F.lit(1)),
        "critical_buckets": (F.sum, at_least(ratio, critical_ratio).cast("int")),
        "peak": (F.min, F.struct((-ratio).alias("negated_ratio"), "bucket")),
    }
    strained_df = region_strain(grid).filter(at_least(ratio, elevated_ratio))
    return sessionize_buckets(strained_df, ["region"], "bucket", agg_specs).select(
        "region",
        F.col("first_ts").alias("start_ts"),
        add_seconds("last_ts", BUCKET_SECONDS).alias("end_ts"),
        "buckets",
        "critical_buckets",
        (-F.col("peak.negated_ratio")).alias("peak_ratio"),
        F.col("peak.bucket").alias("peak_bucket"),
    )


def run_strain_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily share of normal, elevated and critical buckets."""
    return strain_level_shares(read_input(spark, data_dir, "grid_conditions"))


def run_strain_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's strain level distribution for nine candidate threshold pairs."""
    return strain_threshold_sweep(read_input(spark, data_dir, "grid_conditions"))


def run_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of elevated or critical strain, when batteries would be dispatched."""
    return strain_episodes(read_input(spark, data_dir, "grid_conditions"))
