"""Helpers for running Arrow functions in Spark tasks and materializing their results."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattfold.llm.arrays import run_starts, weighted_slices
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.membership import with_may_match
from wattfold.session import truncate_lineage

# Task functions yield results in batches, each with one array per field of the declared schema.
ColumnBatches = Iterable[Sequence]

_OUTPUT_BATCH_BYTES = 2**16
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python holds several copies of it in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory so that Spark can clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return truncate_lineage(df, compression="zstd")
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, together with its class."""

    class ByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return df.sparkSession.sparkContext.broadcast(ByValue())


def with_fields(
    df: DataFrame,
    input_col: Column | str,
    func: Callable[[pa.Array], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Add the fields of `schema` by applying `func`, which yields one output row per input row.

    Only `input_col` is sent to Python, and only once, regardless of downstream filters.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in func(batch):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    added = F.arrow_udf(compute_fields, spark_schema).asNondeterministic()(input_col)
    packed = df.select(F.struct("*").alias("row"), added.alias("added"))
    return unpack_row(
        packed, **{name: F.col("added")[name] for name in spark_schema.names}
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatches], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and return the rows it yields."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], ColumnBatches],
    schema: str,
    rows_per_call: int = 1,
) -> DataFrame:
    """Apply `func` to each group and return the rows it yields. The caller must bound group sizes.

    `keys` must be non-null integer columns. Small groups share a call, up to `rows_per_call` rows.
    Unlike `applyInArrow`, this sends many groups per Arrow batch, reducing overhead for tiny groups.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> ColumnBatches:
        pending_group = None
        for batch in filter(len, batches):
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            starts = run_starts(*(batch[key].to_numpy() for key in keys))
            for groups in weighted_slices(np.diff(starts), rows_per_call):
                yield from func(batch[starts[groups.start] : starts[groups.stop]])
            pending_group = batch[starts[-1] :]
        if pending_group is not None:
            yield from func(pending_group)

    # AQE would size partitions by bytes, which is a poor estimate of the compute cost here.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return map_partitions(grouped, apply_to_groups, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches and return the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            if len(columns[0]):
                buffer.append(_to_record_batch(columns, arrow_schema))
                buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def join_annotations(df: DataFrame, key: Column, annotations: DataFrame) -> DataFrame:
    """Pack `df` into a `row` struct and left-join `annotations`, which must be unique on `key`.

    Unmatched rows get nulls, and most are identified by a prefilter and skip the shuffle.
    """
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    probed = with_may_match(packed, annotations, ["key"])
    annotated = lookup_join(probed.where("may_match"), annotations, ["key"], "left")
    return union_by_name(annotated, probed.where("NOT may_match")).drop("may_match")


def unpack_row(packed: DataFrame, **added: Column) -> DataFrame:
    """Expand the `row` struct into columns, replacing or appending those given in `added`."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in added.items()}
    return packed.select(*columns.values())


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)
