"""Operators for regular time series, which have at most one row per key and time bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattfold.functions.numeric import nan_to_null
from wattfold.functions.temporal import add_seconds, slot_start, time_bucket, time_slot
from wattfold.settings import BUCKET_SECONDS

_SPINE_CHUNK_SIZE = 4096


def series_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by `keys`, for data already aggregated to one row per bucket.

    The time range bounds the partition size (105,120 five-minute buckets a year), even for hot
    keys. Use `operators.ordered` for unaggregated rows.
    """
    return Window.partitionBy(*keys)


def lag_by_time(
    value_col: str, keys: Sequence[str], ts_col: str, seconds: int
) -> Column:
    """Return the series value exactly `seconds` before each row, or null if no such row exists."""
    lag_window = (
        series_window(*keys)
        .orderBy(F.unix_seconds(ts_col))
        .rangeBetween(-seconds, -seconds)
    )
    return F.max(value_col).over(lag_window)


def time_spine(
    df: DataFrame,
    first: Column | str,
    last: Column | str,
    name: str,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Repeat each row for every bucket from `first` to `last` inclusive, stored in column `name`.

    Rows with an empty range or a null bound are dropped. The range is exploded in chunks, so an
    outlier date decades away cannot produce one oversized array.
    """
    start = F.col("_start")
    stop = F.col("_stop")
    chunk = F.col("_chunk")
    return (
        df.withColumns(
            {"_start": time_slot(first, seconds), "_stop": time_slot(last, seconds)}
        )
        .withColumn(
            "_chunk",
            F.explode(
                F.when(start <= stop, F.sequence(start, stop, F.lit(_SPINE_CHUNK_SIZE)))
            ),
        )
        .withColumn(
            "_slot",
            F.explode(F.sequence(chunk, F.least(chunk + _SPINE_CHUNK_SIZE - 1, stop))),
        )
        .withColumn(name, slot_start(F.col("_slot"), seconds))
        .drop("_start", "_stop", "_chunk", "_slot")
    )


def last_bucket_before_next(
    keys: Sequence[str], ts_col: str, seconds: int = BUCKET_SECONDS
) -> Column:
    """Return the bucket just before the series' next row, or the row's own bucket if it is last."""
    next_ts = F.lead(ts_col).over(series_window(*keys).orderBy(ts_col))
    return F.coalesce(add_seconds(next_ts, -seconds), F.col(ts_col))


def bucket_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Compute `extra_aggs` and the means of `measures` per key and non-empty time bucket.

    `ts` becomes the bucket start. Rows with a null `ts` are dropped; means ignore nulls and NaN.
    """
    return (
        df.filter(F.col("ts").isNotNull())
        .groupBy(*keys, time_bucket("ts", seconds).alias("ts"))
        .agg(*extra_aggs, *(F.avg(nan_to_null(name)).alias(name) for name in measures))
    )


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Compute `bucket_means` for every bucket from a key's first to its last, including empty ones.

    `samples` counts a bucket's rows with at least one measure that is neither null nor NaN.
    """
    sample_count = F.count(F.coalesce(*map(nan_to_null, measures))).alias("samples")
    observed = bucket_means(df, keys, measures, sample_count, seconds=seconds)
    gap_end = last_bucket_before_next(keys, "ts", seconds)
    is_observed = F.col("_bucket") == F.col("ts")
    return time_spine(observed, "ts", gap_end, "_bucket", seconds).select(
        *keys,
        F.col("_bucket").alias("ts"),
        F.when(is_observed, F.col("samples")).otherwise(0).alias("samples"),
        *(F.when(is_observed, F.col(name)).alias(name) for name in measures),
    )
