"""Sweep-line operators that match points to time intervals with the same key.

A range join compares each of a key's points with each of its intervals, which is quadratic for a
hot key. These operators only need to sort within short time buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.temporal import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_slot,
)
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.ordered import (
    AggSpecs,
    build_agg_exprs,
    counts_as_of,
    build_merge_agg_exprs,
    running,
    totals_as_of,
)


def boundary_events(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column | str,
    end: Column | str,
    delta_col: str,
) -> DataFrame:
    """Return (keys, ts, `delta_col`) rows: +1 per non-null start and -1 per non-null end."""
    deltas = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("ts", delta_col)
    return intervals.select(*keys, deltas).filter(F.col("ts").isNotNull())


def covered_points(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the points whose `ts` is strictly inside at least one interval with the same key.

    `covers` is the number of matching intervals. An interval with a null end is open-ended.
    """
    deltas, totals = _coverage_deltas(intervals, keys, start, end)
    return totals_as_of(points, deltas, keys, totals, wanted=F.col("covers") > 0)


def cover_counts(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count the points that `covered_points` would return, as (keys, `covers`, `n_points`) rows.

    Only points near an interval boundary are shuffled, regardless of how many are in its interior.
    """
    deltas, totals = _coverage_deltas(intervals, keys, start, end)
    return counts_as_of(points, deltas, keys, totals, wanted=F.col("covers") > 0)


def _coverage_deltas(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> tuple[DataFrame, AggSpecs]:
    non_empty = intervals.filter(F.isnull(end) | (F.col(end) > F.col(start)))
    deltas = boundary_events(
        non_empty, keys, add_seconds(start, 1 / MICROS_PER_SECOND), end, "step"
    )
    return deltas, {"covers": (F.sum, F.col("step"))}


def overlap_seconds(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the seconds per key covered by intervals on both sides, without double counting.

    Both sides need `first_ts` and `last_ts`. On one side, `last_ts` may be null (open-ended).
    """
    deltas = union_by_name(
        boundary_events(left, keys, "first_ts", "last_ts", "in_left"),
        boundary_events(right, keys, "first_ts", "last_ts", "in_right"),
    )
    totals = {
        "in_left": (F.sum, F.col("in_left")),
        "in_right": (F.sum, F.col("in_right")),
        "since": (F.max, F.col("ts")),
    }
    return (
        running(deltas, keys, totals, strict=True)
        .filter((F.col("in_left") > 0) & (F.col("in_right") > 0))
        .groupBy(*keys)
        .agg(
            (F.sum(micros_between("since", "ts")) / MICROS_PER_SECOND).alias(
                "overlap_seconds"
            )
        )
    )


def aggregate_within_radius(
    anchors: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius_seconds: int,
    totals: AggSpecs,
) -> DataFrame:
    """For each (keys, ts) row of `anchors`, compute `totals` over the key's points in the radius.

    Anchors must be distinct. Time is split into buckets as wide as an anchor's window, so each
    window is a suffix of one bucket plus a prefix of the next. Two running aggregates then cover
    every anchor, regardless of how many windows overlap.
    """
    bucket_seconds = 2 * radius_seconds
    bucket_keys = [*keys, "_cell"]
    window_bounds = F.explode(
        F.array(
            add_seconds("_anchor", -radius_seconds),
            add_seconds("_anchor", radius_seconds),
        )
    )
    probes = (
        anchors.select(*keys, F.col("ts").alias("_anchor"))
        .withColumn("ts", window_bounds)
        .withColumn("_cell", time_slot("ts", bucket_seconds))
    )
    bucketed_points = points.withColumn("_cell", time_slot("ts", bucket_seconds))
    point_aggs = (
        lookup_join(
            bucketed_points,
            probes.select(bucket_keys).distinct(),
            bucket_keys,
            "left_semi",
        )
        .groupBy(*bucket_keys, "ts")
        .agg(*build_agg_exprs(totals))
    )

    bucket_window = Window.partitionBy(*bucket_keys)
    suffix_window = bucket_window.orderBy(F.desc("ts"))
    prefix_window = bucket_window.orderBy("ts")
    is_lower_bound = F.col("ts") < F.col("_anchor")
    partial_aggs = {
        name: F.when(is_lower_bound, agg_fn(name).over(suffix_window)).otherwise(
            agg_fn(name).over(prefix_window)
        )
        for name, (agg_fn, _) in totals.items()
    }
    return (
        union_by_name(probes, point_aggs)
        .withColumns(partial_aggs)
        .filter(F.col("_anchor").isNotNull())
        .groupBy(*keys, F.col("_anchor").alias("ts"))
        .agg(*build_merge_agg_exprs(totals))
    )
