"""Fleet-wide meter status and demand during grid strain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import classify_strain
from wattfold.functions.numeric import at_least
from wattfold.functions.temporal import time_bucket
from wattfold.operators.frames import lookup_join
from wattfold.operators.ranking import last_per_key, top_per_key
from wattfold.plans.grid.strain import REGION_BUCKET_KEYS, region_strain
from wattfold.plans.meters.outages import METER_KEYS
from wattfold.plans.weather.hourly import with_region
from wattfold.settings import (
    ELEVATED_RATIO,
    FAULT,
    HOUR,
    OFFLINE,
    ONLINE,
    REPORTING_INTERVAL_SECONDS,
)
from wattfold.sources.inputs import read_inputs

TOP_METERS = 10


def fleet_status(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest reading, current state and last fault for every known meter.

    Only online and offline events set the state; a meter with neither defaults to online.
    """
    readings = telemetry.select(
        "meter_id", F.col("ts").alias("last_seen"), "city", "power_kw", "voltage_v"
    )
    latest_readings = last_per_key(
        readings, METER_KEYS, ["last_seen", "power_kw", "voltage_v", "city"]
    )
    latest_events = events.groupBy(METER_KEYS).agg(
        *(
            F.max(F.when(F.col("event_type") == event_type, F.col("ts"))).alias(
                event_type
            )
            for event_type in (ONLINE, OFFLINE, FAULT)
        )
    )
    state_ts = F.greatest(ONLINE, OFFLINE)
    return latest_readings.join(latest_events, METER_KEYS, "full").select(
        *readings.columns,
        F.when(F.col(OFFLINE) == state_ts, OFFLINE).otherwise(ONLINE).alias("state"),
        state_ts.alias("state_ts"),
        F.col(FAULT).alias("last_fault_ts"),
    )


def _meter_buckets(telemetry: DataFrame, cities: DataFrame) -> DataFrame:
    """Pre-aggregate readings per meter, city and bucket, then join to add the region."""
    totals = telemetry.groupBy(
        "meter_id", "city", time_bucket("ts").alias("bucket")
    ).agg(F.count("*").alias("readings"), F.sum("power_kw").alias("power_sum"))
    return with_region(totals, cities)


def fleet_demand_and_strain(
    telemetry: DataFrame, cities: DataFrame, grid: DataFrame
) -> DataFrame:
    """Sum the meters' mean power per region and bucket, and join the region's grid strain."""
    return (
        _meter_buckets(telemetry, cities)
        .groupBy(*REGION_BUCKET_KEYS, "meter_id")
        .agg((F.sum("power_sum") / F.sum("readings")).alias("meter_kw"))
        .groupBy(REGION_BUCKET_KEYS)
        .agg(F.count("*").alias("meters"), F.sum("meter_kw").alias("fleet_kw"))
        .join(region_strain(grid), REGION_BUCKET_KEYS, "left")
        .withColumn("strain_level", classify_strain(F.col("strain_ratio")))
    )


def top_meters_under_strain(
    telemetry: DataFrame,
    cities: DataFrame,
    grid: DataFrame,
    top_n: int = TOP_METERS,
    strain_threshold: float = ELEVATED_RATIO,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Return the `top_n` meters per region by energy consumption during grid strain."""
    strained_buckets = region_strain(grid).filter(
        at_least(F.col("strain_ratio"), strain_threshold)
    )
    # Round to meter precision so floating-point summation order cannot affect the ranking.
    energy_kwh = F.round(F.sum("power_sum"), 3) * interval_seconds / HOUR
    usage = (
        lookup_join(
            _meter_buckets(telemetry, cities),
            strained_buckets,
            REGION_BUCKET_KEYS,
            "left_semi",
        )
        .groupBy("region", "meter_id")
        .agg(F.sum("readings").alias("readings"), energy_kwh.alias("energy_kwh"))
    )
    top_meters = top_per_key(
        usage, ["region"], [F.desc("energy_kwh"), "meter_id"], top_n, "meter_rank"
    )
    return top_meters.select(
        "region", "meter_rank", "meter_id", "readings", "energy_kwh"
    )


def run_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading, current state and last fault."""
    return fleet_status(
        *read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    )


def run_fleet_demand_and_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet demand and grid strain per region, the signal used for battery dispatch."""
    return fleet_demand_and_strain(
        *read_inputs(spark, data_dir, "meter_telemetry", "cities", "grid_conditions")
    )


def run_top_meters_under_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten demand response candidates per region."""
    return top_meters_under_strain(
        *read_inputs(spark, data_dir, "meter_telemetry", "cities", "grid_conditions")
    )
