"""Diagnostic audits that report suspect data without blocking a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join
from wattfold.operators.ranking import last_per_key
from wattfold.operators.series import bucket_means
from wattfold.plans.ingest.grid import PULL_ORDER
from wattfold.plans.marts.demand_weather import hourly_city_demand
from wattfold.plans.meters.outages import (
    METER_TS_KEYS,
    get_status_events,
    with_previous_state,
)
from wattfold.plans.weather.hourly import CITY_HOUR_KEYS, hourly_city_temps
from wattfold.session import truncate_lineage
from wattfold.settings import OFFLINE, ONLINE
from wattfold.sources.inputs import read_input, read_inputs

LOAD_TOLERANCE_MW = 0.001


def check_duplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Return the (meter_id, ts) keys that have more than one reading.

    `copies` is the row count and `variants` the distinct payload count (1 for exact duplicates).
    """
    # Duplicate keys are rare, so find them first and compare payloads only for those keys.
    duplicate_keys = truncate_lineage(
        telemetry.groupBy(METER_TS_KEYS).count().filter("count > 1")
    )
    return (
        lookup_join(telemetry, duplicate_keys, METER_TS_KEYS, "left_semi")
        .groupBy(*METER_TS_KEYS, "city", "power_kw", "voltage_v")
        .count()
        .groupBy(METER_TS_KEYS)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
    )


def check_event_sequence(events: DataFrame) -> DataFrame:
    """Return online and offline events that repeat the meter's state, suggesting missing events.

    Meters start online, and online events sort first on timestamp ties. `prev_ts` is the timestamp
    of the previous event.
    """
    # Only a timestamp's first event can repeat the state: offline after online is always a change.
    first_event_type = F.when(F.col("is_online"), ONLINE).otherwise(OFFLINE)
    return (
        with_previous_state(get_status_events(events))
        .filter(F.col("is_online") != F.col("was_offline"))
        .select(*METER_TS_KEYS, first_event_type.alias("event_type"), "prev_ts")
    )


def check_weather_coverage(
    telemetry: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the hours and readings with no temperature for each city in the telemetry."""
    is_missing_temp = F.isnull("temp_c")
    coverage = (
        hourly_city_demand(telemetry)
        .join(hourly_city_temps(weather), CITY_HOUR_KEYS, "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("metered_hours"),
            F.count_if(is_missing_temp).alias("uncovered_hours"),
            F.sum(F.when(is_missing_temp, F.col("readings")).otherwise(0)).alias(
                "uncovered_readings"
            ),
            F.min(F.when(is_missing_temp, F.col("hour"))).alias("first_uncovered"),
            F.max(F.when(is_missing_temp, F.col("hour"))).alias("last_uncovered"),
        )
    )
    return coverage.join(cities.select("city", "region"), "city", "left").select(
        "city", F.isnotnull("region").alias("is_known"), *coverage.columns[1:]
    )


def reconcile_load_feed(
    pulls: DataFrame,
    load_feed: DataFrame,
    grid: DataFrame,
    tolerance_mw: float = LOAD_TOLERANCE_MW,
) -> DataFrame:
    """Return the time buckets where the stored load differs from the latest pull.

    `problem` is `missing`, `not_a_number`, or `revised` for a late-arriving correction that
    landed after the first write.
    """
    feed_buckets = lookup_join(
        bucket_means(load_feed, ["pull_id"], ["load_mw"]), pulls, ["pull_id"]
    )
    latest_feed = last_per_key(
        feed_buckets.filter(F.isnotnull("load_mw")), ["ts", "region"], PULL_ORDER
    )
    stored_load = F.col("load_mw")
    feed_load = F.col("feed_load_mw")
    mismatch_reason = (
        F.when(stored_load.isNull(), "missing")
        .when(F.isnan(stored_load), "not_a_number")
        .when(F.abs(stored_load - feed_load) > tolerance_mw, "revised")
    )
    return (
        latest_feed.withColumnRenamed("load_mw", "feed_load_mw")
        .join(grid, ["ts", "region"], "left")
        .withColumn("problem", mismatch_reason)
        .filter(F.isnotnull("problem"))
        .withColumn(
            "stored_load_mw", F.when(F.col("problem") == "revised", stored_load)
        )
        .select("ts", "region", "pull_id", "feed_load_mw", "stored_load_mw", "problem")
    )


def run_check_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate meter readings, distinguishing exact duplicates from conflicting values."""
    return check_duplicate_readings(read_input(spark, data_dir, "meter_telemetry"))


def run_check_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report online and offline events that do not alternate."""
    return check_event_sequence(read_input(spark, data_dir, "meter_events"))


def run_check_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metered hours and readings with no temperature data, per city."""
    return check_weather_coverage(
        *read_inputs(spark, data_dir, "meter_telemetry", "weather", "cities")
    )


def run_reconcile_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between stored loads and the latest feed values."""
    return reconcile_load_feed(
        *read_inputs(spark, data_dir, "grid_pulls", "load_feed", "grid_conditions")
    )
