"""Typed readers for a data directory that stores each input as a `NAME.parquet` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from wattfold.sources.folder import Folder
from wattfold.sources.schemas import RAW_TABLES, input_schema
from wattfold.sources.store import Store
from wattfold.sources.table import Table

MAX_BYTES_PER_BATCH = 64 * 2**30
# Repartition keys. Text payloads compress into so few splits that parsing could leave cores idle.
_DOCUMENT_IDS = {
    "fuel_feed": "pull_id",
    "weather_payloads": "payload_id",
    "meter_messages": "message_id",
}


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def get_input_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the input's raw table if `data_dir` is a store, or None if it is a data directory."""
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return None
    if not (table := Store(spark, data_dir).raw_named(name)).exists():
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return table


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    For the raw tables and `cities`, `data_dir` may also be the root of a store.
    """
    if table := get_input_table(spark, data_dir, name):
        return table.read().select(input_schema(name).names)
    df = spark.read.schema(input_schema(name)).parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if name in _DOCUMENT_IDS and df.rdd.getNumPartitions() * 2 < parallelism:
        return df.repartition(parallelism, _DOCUMENT_IDS[name])
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order of `names`."""
    return [read_input(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw tables from a data directory, keyed by table name."""
    return {table.name: read_input(spark, data_dir, table.name) for table in RAW_TABLES}


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input as a file stream, splitting any backlog into size-limited micro-batches."""
    if get_input_table(spark, data_dir, name):
        raise ValueError(
            f"{data_dir} is a store, whose files get merged and so cannot be streamed;"
            " stream from the data folder, or use a merge job on the store"
        )
    # Spark cannot stream from a single file path, so use a glob that matches a file or a directory.
    return (
        spark.readStream.schema(input_schema(name))
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        # By default, a file moved in with a modification time over a week old would be skipped.
        .option("maxFileAge", "36500d")
        .parquet(f"{literal_path(data_dir)}/{name}[.]parquet")
    )
