"""Resampling of system load samples, which the grid operator publishes at arbitrary intervals."""

from pyspark.sql import DataFrame, SparkSession

from wattfold.operators.series import resample_mean
from wattfold.sources.inputs import read_input


def resample_load_feed(load_feed: DataFrame) -> DataFrame:
    """Resample each pull to 5-minute mean load over its time range. Empty buckets are null."""
    return resample_mean(load_feed, ["pull_id"], ["load_mw"])


def run_resample_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the landed load feed to regular 5-minute intervals."""
    return resample_load_feed(read_input(spark, data_dir, "load_feed"))
