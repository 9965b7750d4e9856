"""Rank-based row selection. Every operator drops non-qualifying rows before the shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.temporal import add_seconds
from wattfold.operators.frames import lookup_join, time_range
from wattfold.operators.ordered import AggFunction
from wattfold.session import truncate_lineage
from wattfold.settings import HOUR, LOOKBACK_HOURS


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, breaking ties on the remaining columns."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls sorting first."""
    return _select_row_per_key(df, keys, order_by, F.max)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str = "ts",
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the latest row per key, at or before `as_of` if given. Null values are preserved."""
    candidates = df if as_of is None else df.filter(F.col(ts_col) <= as_of)
    return last_per_key(candidates, keys, [ts_col])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark plans a filtered row number as a window group limit, so each task shuffles at most `limit`
    rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def trailing_hours(
    df: DataFrame,
    keys: Sequence[str],
    hours: float = LOOKBACK_HOURS,
    ts_col: str = "ts",
) -> DataFrame:
    """Return the rows at most `hours` older than their key's latest row."""
    # Materialize the cutoffs so Spark knows their size and avoids shuffling `df` if they are small.
    cutoffs = truncate_lineage(
        df.groupBy(*keys).agg(
            add_seconds(F.max(ts_col), -hours * HOUR).alias("_cutoff")
        )
    )
    min_cutoff, _ = time_range(cutoffs, "_cutoff")
    recent = lookup_join(df.filter(F.col(ts_col) >= min_cutoff), cutoffs, [*keys])
    return recent.filter(F.col(ts_col) >= F.col("_cutoff")).select(df.columns)


def lower_median(df: DataFrame, value: Column) -> int | None:
    """Return the exact lower median of the non-null integers in `value`, or None if there are none.

    Uses radix selection, 16 bits per pass, so the data is never sorted and each pass collects at
    most 65,536 counts.
    """
    counts = truncate_lineage(
        df.groupBy(value.cast("long").alias("value")).count().dropna()
    )
    rank = None
    for shift in (48, 32, 16, 0):
        high_bits = F.shiftright("value", shift)
        histogram = sorted(counts.groupBy(high_bits).agg(F.sum("count")).collect())
        if not histogram:
            return None
        rank = rank or (sum(row_count for _, row_count in histogram) + 1) // 2
        for prefix, row_count in histogram:
            if rank <= row_count:
                break
            rank -= row_count
        counts = counts.filter(high_bits == prefix)
    return prefix


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn: AggFunction
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    if len(order_by) == 1 and not other_cols:
        # A scalar can use hash aggregation, whereas a struct requires sort aggregation.
        return (
            df.groupBy(*keys)
            .agg(agg_fn(order_by[0]).alias(order_by[0]))
            .select(df.columns)
        )
    selected_row = agg_fn(F.struct(*order_by, *other_cols)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "_winner.*")
        .select(df.columns)
    )
