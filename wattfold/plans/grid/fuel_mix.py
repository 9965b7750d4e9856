"""Generation fuel mix for each data pull."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattfold.sources.fuel_feed import (
    split_fuel_files,
    fuel_lines,
    is_numeric,
    parse_megawatts,
)
from wattfold.sources.inputs import read_inputs


def fuel_mix_shares(fuel_feed: DataFrame, pulls: DataFrame) -> DataFrame:
    """Compute the mean output and share of each non-empty numeric column in each file."""
    cell = F.col("cell")
    total_mw = F.sum("mean_mw").over(Window.partitionBy("pull_id"))
    return (
        fuel_lines(split_fuel_files(fuel_feed))
        .filter(F.isnotnull("ts"))
        .select("pull_id", "header", F.posexplode("cells").alias("index", "cell"))
        .withColumns({"fuel": F.get("header", "index"), "is_numeric": is_numeric(cell)})
        .groupBy("pull_id", (F.col("index") + 1).alias("position"), "fuel")
        .agg(
            F.bool_and("is_numeric").alias("is_numeric"),
            F.avg(F.when(F.col("is_numeric"), parse_megawatts(cell))).alias("mean_mw"),
        )
        .filter(F.col("is_numeric") & F.isnotnull("mean_mw"))
        .withColumn("share", F.try_divide("mean_mw", total_mw))
        .join(pulls, "pull_id")
        .select("pull_id", "position", "region", "fuel", "mean_mw", "share")
    )


def run_fuel_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean output and share of each fuel per pull, regardless of the file's schema."""
    return fuel_mix_shares(*read_inputs(spark, data_dir, "fuel_feed", "grid_pulls"))
