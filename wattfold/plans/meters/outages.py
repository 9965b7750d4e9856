"""Derive outages by pairing each `offline` event with the meter's first strictly later `online`.

Events can be missing or duplicated, so the two types are not assumed to alternate.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import exact_seconds_between, seconds_between
from wattfold.operators.frames import repeat_rows
from wattfold.operators.intervals import cover_counts, covered_points
from wattfold.operators.ordered import AggSpecs, running, totals_as_of
from wattfold.settings import OFFLINE, ONLINE
from wattfold.sources.inputs import read_input

METER_KEYS = ["meter_id"]
METER_TS_KEYS = ["meter_id", "ts"]

# Status events are about 1% of reading volume, so 15 minutes fit in one task even for a shared id.
_running_over_status_events = partial(
    running, keys=METER_KEYS, strict=True, points_per_task=None
)


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events whose type exactly matches one of `event_types`."""
    return events.filter(F.col("event_type").isin(*event_types))


def get_status_events(events: DataFrame) -> DataFrame:
    """Aggregate status events into `is_online` and `is_offline` flags per meter and timestamp.

    If both flags are true, offline takes precedence.
    """
    # Derive both flags from one aggregate so plans that need only one can still reuse the shuffle.
    online_bit, offline_bit = 1, 2
    status_bit = F.when(F.col("event_type") == ONLINE, online_bit).otherwise(
        offline_bit
    )
    return (
        filter_events_by_type(events, ONLINE, OFFLINE)
        .groupBy(METER_TS_KEYS)
        .agg(
            (F.bit_or(status_bit) != offline_bit).alias("is_online"),
            (F.bit_or(status_bit) != online_bit).alias("is_offline"),
        )
    )


def _last_status_aggregates(name: str) -> AggSpecs:
    return {
        name: (F.max, F.col("ts")),
        "last_offline_ts": (F.max, F.when(F.col("is_offline"), F.col("ts"))),
    }


def _is_offline_after(name: str) -> Column:
    return F.coalesce(F.col("last_offline_ts") == F.col(name), F.lit(False))


def with_previous_state(switch_rows: DataFrame) -> DataFrame:
    """Add `prev_ts` and `was_offline` from the meter's previous status event. Meters start online."""
    previous = _running_over_status_events(
        switch_rows, totals=_last_status_aggregates("prev_ts")
    )
    return previous.withColumn("was_offline", _is_offline_after("prev_ts")).drop(
        "last_offline_ts"
    )


def with_recovery(switch_rows: DataFrame) -> DataFrame:
    """Add `recovered_ts` to status events: the meter's next online timestamp, or null if none."""
    next_online = {"recovered_ts": (F.min, F.when(F.col("is_online"), F.col("ts")))}
    return _running_over_status_events(switch_rows, totals=next_online, backward=True)


def extract_outages(status_events: DataFrame) -> DataFrame:
    """Extract outages from the output of `with_recovery`."""
    return status_events.filter("is_offline").select(
        "meter_id",
        F.col("ts").alias("offline_ts"),
        "recovered_ts",
        seconds_between("ts", "recovered_ts").alias("offline_seconds"),
    )


def pair_outages(events: DataFrame) -> DataFrame:
    """Return one row per meter and offline timestamp, with its recovery time (null while open).

    Consecutive offline events all pair with the same next online event.
    """
    return extract_outages(with_recovery(get_status_events(events)))


def offline_windows(events: DataFrame) -> DataFrame:
    """Merge each meter's outages into disjoint intervals, `first_ts` to `last_ts` (null if open)."""
    # A meter's outages overlap if and only if they have the same recovery timestamp.
    return (
        pair_outages(events)
        .groupBy("meter_id", F.col("recovered_ts").alias("last_ts"))
        .agg(F.min("offline_ts").alias("first_ts"))
        .select("meter_id", "first_ts", "last_ts")
    )


def offline_durations(outages: DataFrame) -> DataFrame:
    """Return the count and exact total duration of closed outages per meter."""
    return (
        outages.filter(F.isnotnull("recovered_ts"))
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("closed_outages"),
            F.sum(exact_seconds_between("offline_ts", "recovered_ts")).alias(
                "closed_seconds"
            ),
        )
    )


def readings_during_outages(telemetry: DataFrame, outages: DataFrame) -> DataFrame:
    """Return readings strictly inside their meter's outages, with the outage count in `covers`."""
    return covered_points(telemetry, outages, METER_KEYS, "offline_ts", "recovered_ts")


def count_readings_during_outages(
    telemetry: DataFrame, outages: DataFrame
) -> DataFrame:
    """Return counts (`n_points`) of a meter's readings that fall inside `covers` of its outages."""
    return cover_counts(telemetry, outages, METER_KEYS, "offline_ts", "recovered_ts")


def join_readings_to_outages(telemetry: DataFrame, outages: DataFrame) -> DataFrame:
    """Return each reading once per outage of its meter that strictly contains it."""
    return repeat_rows(readings_during_outages(telemetry, outages), "covers")


def flag_offline_readings(telemetry: DataFrame, switch_rows: DataFrame) -> DataFrame:
    """Add `while_offline` and `state_ts` from the meter's latest status event as of each reading.

    Meters start online, and a status event applies to readings with the same timestamp.
    """
    return totals_as_of(
        telemetry, switch_rows, METER_KEYS, _last_status_aggregates("state_ts")
    ).select(
        *telemetry.columns,
        _is_offline_after("state_ts").alias("while_offline"),
        "state_ts"
    )


def run_offline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping offline intervals per meter."""
    return offline_windows(read_input(spark, data_dir, "meter_events"))


def run_pair_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each offline event with the meter's next recovery."""
    return pair_outages(read_input(spark, data_dir, "meter_events"))
