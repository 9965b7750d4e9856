"""Spark session setup and shared execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattfold.sources.folder import NO_SUCCESS_FILE_OPTIONS, Folder

# Performance tuning for stored tables and streams. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Builds and streams rerun the same few hundred stages; the default cache size is only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_TEMP_CHECKPOINTS: ContextVar[list[str]] = ContextVar("short_lived_steps")


def build_session(
    app_name: str = "wattfold",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below `spark.checkpoint.dir`, the folder that all executors share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _process_temp_dir()).rstrip('/')}/wattfold/{prefix}-{uuid.uuid4().hex}"


@cache
def _process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wattfold-")


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that `truncate_lineage` wrote within this context."""
    checkpoint_paths: list[str] = []
    token = _TEMP_CHECKPOINTS.set(checkpoint_paths)
    try:
        yield
    finally:
        _TEMP_CHECKPOINTS.reset(token)
        for path in checkpoint_paths:
            Folder(spark, path).remove()


def truncate_lineage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in the checkpoint directory and read it back.

    The checkpoint survives executor loss. Parquet allows downstream column pruning and gives the
    planner accurate size statistics for choosing broadcast joins.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path, compression=compression)
    _TEMP_CHECKPOINTS.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within this context. Cached partitions are recomputed on executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def execute_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a job summary."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=schema.names), schema
    )
