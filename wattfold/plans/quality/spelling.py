"""Detection of spelling variants in meter IDs and city names.

All jobs match strings exactly, so `m0042` counts as a separate meter and a misspelled city does not
join to any weather data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.ranking import top_per_key
from wattfold.sources.inputs import read_input


def check_name_variants(telemetry: DataFrame) -> DataFrame:
    """Return names that differ from their canonical spelling only in case or surrounding spaces.

    The canonical spelling, `usual_name`, has the most readings. Ties go to the name that sorts first.
    """
    pair_counts = telemetry.groupBy("meter_id", "city").count()
    counts_by_field = (
        pair_counts.select(
            F.lit(field).alias("field"), F.col(field).alias("name"), "count"
        )
        for field in ("meter_id", "city")
    )
    name_counts = (
        union_by_name(*counts_by_field)
        .groupBy("field", "name")
        .agg(F.sum("count").alias("readings"))
        .withColumn("folded", F.lower(F.trim("name")))
    )
    keys = ["field", "folded"]
    canonical_names = top_per_key(
        name_counts, keys, [F.desc("readings"), "name"], 1, "rank"
    )
    return (
        lookup_join(
            name_counts,
            canonical_names.select(*keys, F.col("name").alias("usual_name")),
            keys,
        )
        .filter(F.col("name") != F.col("usual_name"))
        .select("field", "name", "readings", "usual_name")
    )


def run_check_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meter ID and city variants in the telemetry, each with its canonical spelling."""
    return check_name_variants(read_input(spark, data_dir, "meter_telemetry"))
