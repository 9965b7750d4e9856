"""Gap-based sessionization of timestamped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.temporal import seconds_between, time_slot
from wattfold.operators.ordered import AggSpecs, build_agg_exprs, build_merge_agg_exprs
from wattfold.settings import BUCKET_SECONDS

CELLS_PER_BLOCK = 4096


def aggregate_time_buckets(
    df: DataFrame, keys: Sequence[str], seconds: int, totals: AggSpecs | None = None
) -> DataFrame:
    """Compute `first_ts`, `last_ts` and `totals` per key and `seconds`-wide time bucket."""
    time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return (
        df.groupBy(*keys, time_slot("ts", seconds).alias("_cell"))
        .agg(*time_bounds, *build_agg_exprs(totals or {}))
        .drop("_cell")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_seconds: int, totals: AggSpecs
) -> DataFrame:
    """Group each key's rows into sessions, starting a new one when a gap exceeds `gap_seconds`.

    Returns one row per session with the keys, `first_ts`, `last_ts` and `totals`. Spark's session
    window would sort all rows for a key in one task. To avoid that, rows are pre-aggregated into
    `gap_seconds`-wide buckets (cells), which cannot contain a session break. Cells are then merged
    within fixed-size blocks, and only sessions at a block boundary are merged across blocks.
    """
    block_id = time_slot("first_ts", gap_seconds * CELLS_PER_BLOCK)
    first_cell = F.pmod(time_slot("first_ts", gap_seconds), CELLS_PER_BLOCK)
    last_cell = F.pmod(time_slot("last_ts", gap_seconds), CELLS_PER_BLOCK)
    is_interior = (first_cell > 0) & (last_cell < CELLS_PER_BLOCK - 1)

    sessions = aggregate_time_buckets(df, keys, gap_seconds, totals)
    for group_key in (block_id, F.when(is_interior, block_id)):
        sessions = _chain(
            sessions.withColumn("_group", group_key),
            [*keys, "_group"],
            gap_seconds,
            totals,
        )
    return sessions.drop("_group")


def sessionize_buckets(
    df: DataFrame, keys: Sequence[str], ts: str, totals: AggSpecs
) -> DataFrame:
    """Merge consecutive buckets into sessions. Expects one row per key and bucket."""
    agg_inputs = (expr.alias(name) for name, (_, expr) in totals.items())
    intervals = df.select(
        *keys, F.col(ts).alias("first_ts"), F.col(ts).alias("last_ts"), *agg_inputs
    )
    return _chain(intervals, keys, BUCKET_SECONDS, totals)


def _chain(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, totals: AggSpecs
) -> DataFrame:
    """Merge each key's non-overlapping intervals that are at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    gap = seconds_between(F.lag("last_ts").over(window), "first_ts")
    return (
        intervals.withColumn("_breaks", gap > gap_seconds)
        .withColumn("_chain", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *build_merge_agg_exprs(totals),
        )
        .drop("_chain")
    )
