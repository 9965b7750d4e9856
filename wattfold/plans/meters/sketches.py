"""Approximate fleet statistics from mergeable sketches, in one pass with a few KB shuffled per group."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import utc_day
from wattfold.sources.inputs import read_input

# 2**14 HLL registers give a standard error of 0.8%; counts for small groups are nearly exact.
DISTINCT_SKETCH_BITS = 14
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
POWER_QUANTILES = {"p50_kw": 0.5, "p95_kw": 0.95, "p99_kw": 0.99}
# Top-k sketch size. Keeps each meter's count error below 0.2% of the day's rows.
TRACKED_METERS = 1024
HEAVY_HITTER_SHARE = 0.015


def approx_active_meters(telemetry: DataFrame) -> DataFrame:
    """Count readings and estimate distinct meters per (city, day), per city, per day and overall."""
    sketches = telemetry.groupBy("city", utc_day("ts").alias("day")).agg(
        F.count("*").alias("readings"),
        # Hash the ID first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("meter_id"), DISTINCT_SKETCH_BITS).alias("meters"),
    )
    grain = F.get(
        F.lit(["city_day", "city", "day", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("city", "day")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("active_meters"),
        )
        .select("grain", "city", "day", "readings", "active_meters")
    )


def approx_power_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 power per city and UTC day, without interpolation."""
    quantiles = F.percentile_approx(
        "power_kw", list(POWER_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return telemetry.groupBy("city", utc_day("ts").alias("day")).agg(
        F.count("*").alias("readings"),
        *(quantiles[index].alias(name) for index, name in enumerate(POWER_QUANTILES)),
    )


def approx_heavy_hitter_meters(
    telemetry: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return meter IDs estimated to account for at least `min_share` of a UTC day's readings."""
    # At most 1 / min_share IDs can reach the threshold; the 1.5 factor allows for sketch error.
    max_items = F.lit(math.ceil(1.5 / min_share))
    top_meters = F.call_function(
        "approx_top_k", F.col("meter_id"), max_items, F.lit(TRACKED_METERS)
    )
    return (
        telemetry.groupBy(utc_day("ts").alias("day"))
        .agg(F.count("*").alias("day_readings"), top_meters.alias("frequent"))
        .select(
            "day", F.inline("frequent").alias("meter_id", "readings"), "day_readings"
        )
        .filter(F.col("readings") >= F.col("day_readings") * min_share)
    )


def run_approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting meters by city, by day and overall."""
    return approx_active_meters(read_input(spark, data_dir, "meter_telemetry"))


def run_approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate household power percentiles for each city and day."""
    return approx_power_quantiles(read_input(spark, data_dir, "meter_telemetry"))


def run_approx_chatty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter meter IDs, such as an ID shared by many devices."""
    return approx_heavy_hitter_meters(read_input(spark, data_dir, "meter_telemetry"))
