"""A build that infers the meter reporting interval from the data, so it needs no configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import micros_between
from wattfold.operators.ordered import aggregate_by_timestamp
from wattfold.operators.ranking import lower_median
from wattfold.plans.build.quarantine import build_marts_with_quarantine
from wattfold.plans.marts.meter_health import METER_HEALTH
from wattfold.plans.meters.outages import METER_KEYS, METER_TS_KEYS
from wattfold.settings import REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_history
from wattfold.sources.schemas import TELEMETRY
from wattfold.sources.store import Store


def measure_interval(telemetry: DataFrame) -> float:
    """Return the median gap in seconds between a meter's distinct timestamps, across all meters.

    Each gap is rounded up to milliseconds. Falls back to the default interval if there are no gaps.
    """
    timestamps = aggregate_by_timestamp(telemetry.select(METER_TS_KEYS), METER_KEYS, {})
    gap_ms = F.call_function("div", micros_between("ts", "next_ts") + 999, F.lit(1000))
    median_ms = lower_median(timestamps, gap_ms)
    return float(REPORTING_INTERVAL_SECONDS) if median_ms is None else median_ms / 1000


def run_build_with_measured_interval(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build with quarantine at the measured interval and return the published meter health mart."""
    store = Store.open(spark, store_dir)
    raw = read_history(spark, data_dir)
    interval_seconds = measure_interval(raw[TELEMETRY.name])
    build_marts_with_quarantine(store, raw, interval_seconds)
    health_df = store.mart(METER_HEALTH.name).read()
    return health_df.select(
        "meter_id",
        F.lit(interval_seconds).alias("interval_seconds"),
        *health_df.columns[1:]
    )
