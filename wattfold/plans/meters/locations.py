"""Meter location history. Readings are the only source, and a meter id can move between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.ordered import build_agg_exprs, time_bucket_id, running
from wattfold.plans.meters.outages import METER_KEYS, METER_TS_KEYS
from wattfold.session import truncate_lineage
from wattfold.sources.inputs import read_input
from wattfold.sources.store import Store
from wattfold.sources.table import TableLayout


def city_observations(telemetry: DataFrame) -> DataFrame:
    """Return a subset of (meter_id, ts, city) observations that includes every city change.

    Conflicts at the same timestamp resolve to the minimum city. A meter nearly always stays in one
    city for a whole time bucket; only its first reading is then kept, to avoid shuffling the rest.
    """
    bucket_keys = [*METER_KEYS, "piece"]
    readings = telemetry.select(*METER_TS_KEYS, "city", time_bucket_id().alias("piece"))
    buckets = truncate_lineage(
        readings.groupBy(*bucket_keys, "city")
        .agg(F.min("ts").alias("ts"))
        .groupBy(bucket_keys)
        .agg(
            F.min("ts").alias("ts"),
            F.min("city").alias("city"),
            F.count("*").alias("cities"),
        )
    )
    multi_city_buckets = truncate_lineage(
        buckets.filter(F.col("cities") > 1).select(bucket_keys)
    )
    multi_city_readings = (
        lookup_join(readings, multi_city_buckets, bucket_keys, "left_semi")
        .groupBy(METER_TS_KEYS)
        .agg(F.min("city").alias("city"))
    )
    return union_by_name(
        multi_city_readings,
        buckets.filter(F.col("cities") == 1).select(multi_city_readings.columns),
    )


def with_city_as_of(df: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join each distinct (meter_id, ts) to the meter's latest `city` at or before `ts`."""
    timeline = union_by_name(observations, df.withColumn("is_asked", F.lit(True)))
    agg_specs = {
        "sighting": (F.max, F.when(F.isnull("is_asked"), F.struct("ts", "city")))
    }
    # Nulls sort first, so a reading with the same timestamp as the row is included.
    enriched = running(
        timeline, METER_KEYS, agg_specs, order=["ts", "is_asked"]
    ).filter("is_asked")
    return enriched.select(*df.columns, "sighting.city")


def city_changes(telemetry: DataFrame) -> DataFrame:
    """Return (meter_id, ts, city) for each meter's first reading and every later city change."""
    agg_specs = {"previous": (F.max, F.struct("ts", "city"))}
    observations = running(
        city_observations(telemetry), METER_KEYS, agg_specs, strict=True
    )
    return observations.filter(~F.col("previous.city").eqNullSafe(F.col("city"))).drop(
        "previous"
    )


def meter_city_history(telemetry: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each meter's city. Each version ends when the next begins."""
    changes = truncate_lineage(city_changes(telemetry))
    agg_specs = {
        "version": (F.sum, F.lit(1)),
        "period": (F.max, F.struct("ts", "city")),
    }
    # Every change after a meter's first closes the previous version.
    closed_versions = (
        running(changes, METER_KEYS, agg_specs, strict=True)
        .filter(F.isnotnull("version"))
        .withColumnRenamed("ts", "valid_to")
    )
    current_versions = changes.groupBy(METER_KEYS).agg(*build_agg_exprs(agg_specs))
    return union_by_name(closed_versions, current_versions).select(
        "meter_id",
        "version",
        "period.city",
        F.col("period.ts").alias("valid_from"),
        "valid_to",
    )


def run_meter_city_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the table `meter_city_history` and return it."""
    history = meter_city_history(read_input(spark, data_dir, "meter_telemetry"))
    layout = TableLayout(order_by=("meter_id", "version"))
    return Store.open(spark, store_dir).materialize(
        "meter_city_history", history, layout
    )
