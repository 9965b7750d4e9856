"""Meter availability and outage recovery metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket,
    time_slot,
    utc_day,
)
from wattfold.operators.intervals import overlap_seconds
from wattfold.operators.ordered import running
from wattfold.operators.series import time_spine
from wattfold.operators.sessions import sessionize
from wattfold.plans.meters.outages import (
    METER_KEYS,
    METER_TS_KEYS,
    offline_windows,
    pair_outages,
    get_status_events,
    with_previous_state,
)
from wattfold.session import truncate_lineage
from wattfold.settings import DAY, MAX_SESSION_GAP_SECONDS, REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_input, read_inputs


def _max_event_ts(events: DataFrame) -> Column:
    return events.agg(F.max("ts")).scalar()


def meter_availability(events: DataFrame) -> DataFrame:
    """Compute offline time and availability per meter and UTC day, omitting fully online days.

    Overlapping outages are counted once. Open outages end at the latest event in the whole log.
    """
    end_ts = F.coalesce("last_ts", _max_event_ts(events))
    windows = offline_windows(events).withColumn("last_ts", end_ts)
    daily_offline_micros = micros_between(
        F.greatest("first_ts", "midnight"),
        F.least("last_ts", add_seconds("midnight", DAY)),
    )
    return (
        time_spine(windows, "first_ts", "last_ts", "midnight", DAY)
        .groupBy("meter_id", utc_day("midnight").alias("day"))
        .agg((F.sum(daily_offline_micros) / MICROS_PER_SECOND).alias("offline_seconds"))
        .filter(F.col("offline_seconds") > 0)
        .withColumn("availability", 1 - F.col("offline_seconds") / DAY)
    )


def offline_meters_over_time(events: DataFrame) -> DataFrame:
    """Count state transitions and meters still offline for every bucket in the log's time range."""
    transitions = (
        with_previous_state(get_status_events(events))
        .filter(F.col("is_offline") != F.col("was_offline"))
        .groupBy(time_bucket("ts").alias("bucket"))
        .agg(
            F.count_if("is_offline").alias("went_offline"),
            F.count_if("was_offline").alias("came_online"),
        )
    )
    time_range = events.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    buckets = (
        time_spine(time_range, "first_ts", "last_ts", "bucket")
        .select("bucket")
        .join(transitions, "bucket", "left")
        .fillna(0)
    )
    agg_specs = {
        "offline_meters": (F.sum, F.col("went_offline") - F.col("came_online"))
    }
    return running(
        buckets, [], agg_specs, order=["bucket"], piece=time_slot("bucket", DAY)
    )


def outage_recovery_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of still being offline after each observed duration.

    Durations are rounded up to seconds. Open outages are right-censored at the log's latest event.
    """
    duration_micros = micros_between(
        "offline_ts", F.coalesce("recovered_ts", _max_event_ts(events))
    )
    duration_counts = truncate_lineage(
        pair_outages(events)
        .withColumn("after_seconds", F.ceil(duration_micros / MICROS_PER_SECOND))
        .groupBy("after_seconds")
        .agg(F.count("*").alias("ended"), F.count("recovered_ts").alias("recovered"))
    )
    window_args = {
        "order": ["after_seconds"],
        "piece": F.floor(F.col("after_seconds") / DAY),
    }
    at_risk = running(
        duration_counts,
        [],
        {"at_risk": (F.sum, F.col("ended"))},
        backward=True,
        **window_args
    )

    # Compute the cumulative product as a sum of logs. Only the last factor can be 0 (undefined log).
    hazard = F.col("recovered") / F.col("at_risk")
    survival_agg = {"log_survival": (F.sum, F.log1p(-hazard))}
    return running(
        at_risk.filter(F.col("recovered") > 0), [], survival_agg, **window_args
    ).select(
        "after_seconds",
        "at_risk",
        "recovered",
        F.when(hazard < 1, F.exp("log_survival")).otherwise(0.0).alias("still_offline"),
    )


def meter_sessions(
    telemetry: DataFrame, max_gap_seconds: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize readings per meter: `first_ts`, `last_ts` and distinct timestamp count `instants`."""
    timestamps = telemetry.select(METER_TS_KEYS).distinct()
    return sessionize(
        timestamps, METER_KEYS, max_gap_seconds, {"instants": (F.sum, F.lit(1))}
    )


def meter_health_without_downtime(
    telemetry: DataFrame,
    events: DataFrame,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
    max_gap_seconds: int = MAX_SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute each meter's reporting rate within its sessions, excluding collector downtime.

    Duplicate readings and overlapping outage time are counted once.
    """
    sessions = truncate_lineage(meter_sessions(telemetry, max_gap_seconds))
    session_micros = F.sum(micros_between("first_ts", "last_ts"))
    downtime_micros = (
        micros_between(F.min("first_ts"), F.max("last_ts")) - session_micros
    )
    totals = sessions.groupBy(METER_KEYS).agg(
        F.sum("instants").alias("instants"),
        F.count("*").alias("sessions"),
        (downtime_micros / MICROS_PER_SECOND).alias("downtime_seconds"),
        (session_micros / MICROS_PER_SECOND).alias("session_seconds"),
    )
    offline_in_sessions = overlap_seconds(sessions, offline_windows(events), METER_KEYS)
    offline_seconds = F.zeroifnull("overlap_seconds")
    expected_readings = (
        F.col("session_seconds") - offline_seconds
    ) / interval_seconds + F.col("sessions")
    return totals.join(offline_in_sessions, METER_KEYS, "left").select(
        "meter_id",
        "instants",
        "sessions",
        "downtime_seconds",
        offline_seconds.alias("offline_seconds"),
        expected_readings.alias("expected_readings"),
        (F.col("instants") / expected_readings).alias("reporting_rate"),
    )


def run_meter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily offline time and availability per meter."""
    return meter_availability(read_input(spark, data_dir, "meter_events"))


def run_offline_meters_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offline meters across the fleet per 5-minute bucket."""
    return offline_meters_over_time(read_input(spark, data_dir, "meter_events"))


def run_outage_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a meter is still offline after a given duration."""
    return outage_recovery_curve(read_input(spark, data_dir, "meter_events"))


def run_meter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each meter's collector was running."""
    return meter_sessions(read_input(spark, data_dir, "meter_telemetry"))


def run_meter_health_without_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting rate per meter, excluding collector downtime."""
    return meter_health_without_downtime(
        *read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    )
