"""Supply voltage quality metrics from meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.electrical import is_abnormal_voltage
from wattfold.functions.temporal import add_seconds
from wattfold.operators.clipping import sigma_clip
from wattfold.operators.frames import union_by_name
from wattfold.operators.ordered import running
from wattfold.operators.sessions import sessionize
from wattfold.plans.meters.outages import (
    METER_KEYS,
    METER_TS_KEYS,
    filter_events_by_type,
)
from wattfold.session import truncate_lineage
from wattfold.settings import (
    FAULT,
    MAX_READING_GAP_SECONDS,
    NORMAL_VOLTAGE_RANGE,
    REPORTING_INTERVAL_SECONDS,
)
from wattfold.sources.inputs import read_input, read_inputs

MIN_EXCURSION_INSTANTS = 3


def voltage_excursions(
    telemetry: DataFrame,
    events: DataFrame,
    min_instants: int = MIN_EXCURSION_INSTANTS,
    max_gap_seconds: int = MAX_READING_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each meter's out-of-range voltage readings into sustained sags and swells.

    `has_fault` flags a fault reported during the excursion or up to one interval before it.
    """
    voltage = F.col("voltage_v")
    kind = F.when(voltage < NORMAL_VOLTAGE_RANGE[0], "sag").otherwise("swell")
    # Negate sag voltages so that max() finds the extreme for both sags and swells.
    sign = F.when(F.col("kind") == "sag", -1).otherwise(1)
    abnormal_readings = (
        telemetry.filter(is_abnormal_voltage(voltage))
        .withColumn("kind", kind)
        .groupBy(*METER_TS_KEYS, "kind")
        .agg(F.max(sign * voltage).alias("extreme"))
    )
    session_aggs = {"instants": (F.sum, F.lit(1)), "extreme": (F.max, F.col("extreme"))}
    sessions = sessionize(
        abnormal_readings, ["meter_id", "kind"], max_gap_seconds, session_aggs
    )
    excursions = truncate_lineage(sessions.filter(F.col("instants") >= min_instants))

    faults = filter_events_by_type(events, FAULT).select(METER_TS_KEYS).distinct()
    # Faults have a null `kind` and sort first, so a fault at an excursion's end time is included.
    timeline = union_by_name(excursions.withColumnRenamed("last_ts", "ts"), faults)
    last_fault_agg = {"fault_ts": (F.max, F.when(F.isnull("kind"), F.col("ts")))}
    has_fault = F.col("fault_ts") >= add_seconds(
        "first_ts", -REPORTING_INTERVAL_SECONDS
    )
    return (
        running(timeline, METER_KEYS, last_fault_agg, order=["ts", "kind"])
        .filter(F.isnotnull("kind"))
        .select(
            "meter_id",
            "kind",
            F.col("first_ts").alias("start_ts"),
            F.col("ts").alias("end_ts"),
            "instants",
            (sign * F.col("extreme")).alias("extreme_v"),
            F.coalesce(has_fault, F.lit(False)).alias("has_fault"),
        )
    )


def voltage_baseline(telemetry: DataFrame) -> DataFrame:
    """Compute each meter's baseline voltage and spread after 3-sigma clipping of sags and swells."""
    clipped_stats = sigma_clip(telemetry, METER_KEYS, "voltage_v")
    return clipped_stats.toDF(
        "meter_id", "rounds", "kept", "removed", "baseline_v", "spread_v"
    )


def run_voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained voltage sags and swells and flag those with a reported fault."""
    return voltage_excursions(
        *read_inputs(spark, data_dir, "meter_telemetry", "meter_events")
    )


def run_voltage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's baseline voltage and spread."""
    return voltage_baseline(read_input(spark, data_dir, "meter_telemetry"))
