"""Data quality checks that return their violations. A check passes when it returns no rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.numeric import is_outside_range
from wattfold.functions.temporal import seconds_between
from wattfold.operators.series import series_window
from wattfold.operators.sessions import aggregate_time_buckets
from wattfold.plans.meters.outages import pair_outages, join_readings_to_outages
from wattfold.plans.staging import stg_grid_conditions, stg_meter_telemetry
from wattfold.settings import EVENT_TYPES, MAX_GRID_GAP_SECONDS, VALID_RATIO_RANGE
from wattfold.sources.inputs import read_input, read_inputs


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(F.isnull(column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their `row_count`."""
    return _value_counts(df.filter(F.isnotnull(column)), column).filter(
        F.col("row_count") > 1
    )


def check_accepted_values(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return non-null values that have no exact match in `values`, with their `row_count`."""
    return _value_counts(df.filter(~F.col(column).isin(*values)), column)


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return rows where `column` is NaN or outside the inclusive range. Nulls pass."""
    return df.filter(is_outside_range(F.col(column), low, high))


def check_no_gaps(
    df: DataFrame, keys: Sequence[str], max_gap_seconds: int = MAX_GRID_GAP_SECONDS
) -> DataFrame:
    """Return (ts, keys, prev_ts) for each gap longer than `max_gap_seconds` in a key's series.

    Such a gap cannot fit inside a time bucket of that width, so only the first and last timestamps
    of each bucket are compared.
    """
    prev_ts = F.lag("last_ts").over(series_window(*keys).orderBy("first_ts"))
    return (
        aggregate_time_buckets(df, keys, max_gap_seconds)
        .select(F.col("first_ts").alias("ts"), *keys, prev_ts.alias("prev_ts"))
        .filter(seconds_between("prev_ts", "ts") > max_gap_seconds)
    )


def check_no_offline_telemetry(telemetry: DataFrame, events: DataFrame) -> DataFrame:
    """Return each reading once per outage that strictly contains it. Open outages have no end bound."""
    return join_readings_to_outages(telemetry, pair_outages(events))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


def run_check_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event types outside the accepted set, with their counts."""
    events = read_input(spark, data_dir, "meter_events")
    return check_accepted_values(events, "event_type", EVENT_TYPES)


def run_check_strain_ratio_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grid rows whose strain ratio is outside the valid range."""
    grid = stg_grid_conditions(read_input(spark, data_dir, "grid_conditions"))
    return check_range(grid, "strain_ratio", *VALID_RATIO_RANGE)


def run_check_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps longer than 20 minutes in each region's time series."""
    return check_no_gaps(read_input(spark, data_dir, "grid_conditions"), ["region"])


def run_check_offline_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings sent while the meter was marked offline."""
    telemetry, events = read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    return check_no_offline_telemetry(stg_meter_telemetry(telemetry), events)
