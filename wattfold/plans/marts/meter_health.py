"""Meter health mart: reporting reliability metrics per meter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import seconds_between
from wattfold.plans.marts.definition import Mart
from wattfold.plans.meters.outages import offline_durations, pair_outages
from wattfold.settings import REPORTING_INTERVAL_SECONDS
from wattfold.sources.inputs import read_inputs
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


def aggregate_meter_readings(telemetry: DataFrame) -> DataFrame:
    """Return the reading count and the first and last reading timestamps per meter."""
    return telemetry.groupBy("meter_id").agg(
        F.count("*").alias("readings_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def join_outage_totals(reading_totals: DataFrame, outages: DataFrame) -> DataFrame:
    """Left join each meter's reading totals to its closed outage totals."""
    return reading_totals.join(offline_durations(outages), "meter_id", "left")


def _measures(
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> dict[str, Column]:
    offline_seconds = F.zeroifnull("closed_seconds").cast("double")
    online_seconds = F.greatest(
        seconds_between("first_seen", "last_seen") - offline_seconds, F.lit(0.0)
    )
    expected_readings = online_seconds / interval_seconds + 1
    return {
        "readings_count": F.col("readings_count"),
        "last_seen": F.col("last_seen"),
        "offline_events_count": F.zeroifnull("closed_outages"),
        "total_offline_seconds": offline_seconds,
        "expected_readings": expected_readings,
        "reporting_rate": F.col("readings_count") / expected_readings,
    }


METER_HEALTH = Mart(
    name="fct_meter_health",
    columns=(
        "meter_id string, readings_count bigint, last_seen timestamp, offline_events_count bigint,"
        " total_offline_seconds double, expected_readings double, reporting_rate double"
    ),
    keys=("meter_id",),
    layout=TableLayout(order_by=("meter_id",)),
    folds={
        "readings_count": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "closed_outages": F.sum,
        "closed_seconds": F.sum,
    },
    fact_count="readings_count",
    measures=_measures,
)


def fct_meter_health(
    telemetry: DataFrame,
    events: DataFrame,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
    outages: DataFrame | None = None,
) -> DataFrame:
    """Compute closed outage totals and the reporting rate for each meter with readings.

    One reading is expected every `interval_seconds` between the first and last reading, excluding
    outage time. Open outages are ignored and overlapping ones are each counted in full, so the rate
    can exceed 1; collector downtime lowers it. `meter_health_without_downtime` corrects all three.

    Pass the stored result of `pair_outages(events)` as `outages` to avoid recomputing it.
    """
    totals = join_outage_totals(
        aggregate_meter_readings(telemetry), outages or pair_outages(events)
    )
    return METER_HEALTH.finish(totals, interval_seconds=interval_seconds)


def run_fct_meter_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    interval_seconds: float = REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """Rebuild the meter health mart, overwrite the stored table and return it."""
    telemetry, events = read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    mart = fct_meter_health(telemetry, events, interval_seconds)
    return METER_HEALTH.publish(Store.open(spark, store_dir), mart)
