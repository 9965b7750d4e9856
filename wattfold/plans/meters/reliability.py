"""Standard utility reliability indices, treating each meter as a customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.functions.temporal import seconds_between
from wattfold.plans.meters.locations import city_observations, with_city_as_of
from wattfold.plans.meters.outages import offline_windows
from wattfold.plans.weather.hourly import with_region
from wattfold.settings import MINUTE
from wattfold.sources.inputs import read_inputs

# By convention, an interruption of up to five minutes is momentary and a longer one sustained.
MOMENTARY_MINUTES = 5


def reliability_indices(
    events: DataFrame, telemetry: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute interruption frequency and duration indices per region over the full history.

    `saifi` and `maifi` are sustained and momentary interruptions per meter. `saidi_minutes` and
    `caidi_minutes` are the sustained duration per meter and per sustained interruption.
    Overlapping outages merge into one interruption, attributed to the region the meter last
    reported from. Open interruptions have no duration yet and are only counted. A region's meter
    count includes every meter that ever reported from it.
    """
    meter_regions = with_region(telemetry.select("meter_id", "city").distinct(), cities)
    meter_counts = meter_regions.groupBy("region").agg(
        F.count_distinct("meter_id").alias("meters")
    )

    windows = offline_windows(events).withColumnRenamed("first_ts", "ts")
    duration_minutes = seconds_between("ts", "last_ts") / MINUTE
    is_sustained = duration_minutes > MOMENTARY_MINUTES
    interruptions = (
        with_region(with_city_as_of(windows, city_observations(telemetry)), cities)
        .groupBy("region")
        .agg(
            F.count_if(F.isnull("last_ts")).alias("open_interruptions"),
            F.count_if(~is_sustained).alias("momentary"),
            F.count_if(is_sustained).alias("sustained"),
            F.sum(F.when(is_sustained, duration_minutes)).alias("minutes"),
        )
    )
    return (
        meter_counts.join(interruptions, "region", "left")
        .fillna(0)
        .select(
            "region",
            "meters",
            "open_interruptions",
            F.try_divide("momentary", "meters").alias("maifi"),
            F.try_divide("sustained", "meters").alias("saifi"),
            F.try_divide("minutes", "meters").alias("saidi_minutes"),
            F.try_divide("minutes", "sustained").alias("caidi_minutes"),
        )
    )


def run_reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of interruptions per meter in each region."""
    return reliability_indices(
        *read_inputs(spark, data_dir, "meter_events", "meter_telemetry", "cities")
    )
