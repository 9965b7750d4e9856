"""Skew-resistant running aggregates and as-of lookups over each key's history.

A window partitioned by key alone sorts all of a hot key's rows in a single task. These operators
also partition by short time buckets (`_piece`). Each bucket is aggregated map-side to one row.
Those rows, whose count depends on the time range rather than the data volume, give each bucket's
offsets (its initial totals), so buckets can run in parallel. Oversized buckets are split further.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattfold.functions.temporal import MICROS_PER_SECOND, time_slot
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.membership import bloom_prefilter
from wattfold.session import truncate_lineage
from wattfold.settings import MINUTE

TIME_BUCKET_SECONDS = 15 * MINUTE
POINTS_PER_TASK = 1_000_000
MIN_SPLITS_PER_BUCKET = 64

# An aggregate function that can also merge its own partial results: `F.sum`, `F.min` or `F.max`.
AggFunction = Callable[[Column | str], Column]
# Output column name -> (aggregate function, input expression).
AggSpecs = Mapping[str, tuple[AggFunction, Column]]


def build_agg_exprs(totals: AggSpecs) -> list[Column]:
    """Build the expressions that compute `totals` from input rows."""
    return [agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]


def build_merge_agg_exprs(totals: AggSpecs) -> list[Column]:
    """Build the expressions that merge partial results of `totals`."""
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()]


def time_bucket_id(ts_col: str = "ts") -> Column:
    """Return the ID of the time bucket containing `ts_col`."""
    return time_slot(ts_col, TIME_BUCKET_SECONDS)


def running(
    df: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    *,
    order: Sequence[str] = ("ts",),
    piece: Column | None = None,
    backward: bool = False,
    strict: bool = False,
    points_per_task: int | None = POINTS_PER_TASK,
) -> DataFrame:
    """Add each of `totals` as a running aggregate over the key's rows up to the current row.

    `strict` excludes the current row and `backward` reverses `order`. The first column of `order`
    must be a timestamp, unless `piece` supplies a bucket ID that is non-decreasing along it.
    Deduplicate or pre-aggregate first: a key's rows with the same timestamp always share a task.

    Time buckets are counted eagerly to split those with more than `points_per_task` rows. Pass None
    to skip that step for inputs known to be sparse.
    """
    direction = F.desc if backward else F.asc
    rows = df.withColumns(_agg_inputs(totals))
    if piece is None and points_per_task:
        rows, offsets = _split_oversized_partitions(
            rows, keys, totals, order[0], direction, points_per_task
        )
    else:
        rows = rows.withColumn(
            "_piece", time_bucket_id(order[0]) if piece is None else piece
        )
        offsets = _partition_offsets(rows, keys, totals, direction)
    rows_with_offsets = union_by_name(rows, offsets.drop("_rows"))
    return _accumulate_within_partitions(
        rows_with_offsets, keys, totals, [*map(direction, order)], strict
    )


def with_previous_ts(
    df: DataFrame, keys: Sequence[str], ts_col: str = "ts"
) -> DataFrame:
    """Add `prev_ts`, the timestamp of the key's previous row, or null for its first row."""
    return running(
        df, keys, {"prev_ts": (F.max, F.col(ts_col))}, order=[ts_col], strict=True
    )


def aggregate_by_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Aggregate `totals` per key and `ts`, and add `next_ts`, the key's next distinct timestamp.

    Aggregation and sorting share a single shuffle. Only timestamps with more than `points_per_task`
    rows, such as those of a heavily duplicated record, are also pre-aggregated.
    """
    bucket_keys = [*keys, "_piece"]
    next_ts_spec = {"next_ts": (F.min, F.col("ts"))}
    rows = df.withColumns({**_agg_inputs(next_ts_spec), **_agg_inputs(totals)})
    rows, offsets = _split_oversized_partitions(
        rows, keys, next_ts_spec, "ts", F.desc, points_per_task
    )

    skewed_buckets = offsets.filter(F.col("_rows") > points_per_task).select(
        bucket_keys
    )
    if not skewed_buckets.isEmpty():
        skewed_buckets = truncate_lineage(skewed_buckets)
        pre_aggregated = (
            lookup_join(rows, skewed_buckets, bucket_keys, "left_semi")
            .groupBy(*bucket_keys, "ts", "next_ts")
            .agg(*build_merge_agg_exprs(totals))
        )
        rows = union_by_name(
            lookup_join(rows, skewed_buckets, bucket_keys, "left_anti"), pre_aggregated
        )

    bucket_window = Window.partitionBy(bucket_keys).orderBy(
        F.desc("_opening"), F.desc("ts")
    )
    same_ts_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    later_ts_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name(rows, offsets).select(
            *keys,
            "ts",
            *(
                agg_fn(name).over(same_ts_window).alias(name)
                for name, (agg_fn, _) in totals.items()
            ),
            F.min("next_ts").over(later_ts_window).alias("next_ts"),
        )
        # Deduplicate: only the first row per timestamp has a `next_ts` that differs from `ts`.
        .filter(F.isnotnull("ts") & ~F.col("next_ts").eqNullSafe(F.col("ts")))
    )


def totals_as_of(
    points: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    points_per_task: int = POINTS_PER_TASK,
    wanted: Column | None = None,
) -> DataFrame:
    """Add to every row of `points` the `totals` of its key's `changes` at or before its `ts`.

    The points are shuffled once. A bucket with several times `points_per_task` points, such as from
    a heavily duplicated record, is salted, and its changes are replicated to every salt value.

    `wanted` is an optional filter on the result and must reject null totals. Buckets that have no
    changes and whose initial totals fail the filter are pruned before the shuffle.
    """
    bucketed_points, changes, offsets = _prepare_as_of_buckets(
        points, changes, keys, totals, points_per_task
    )
    if wanted is not None:
        offsets = offsets.filter(wanted | (F.col("_changes") > 0))
        bucketed_points = bloom_prefilter(bucketed_points, offsets, [*keys, "_piece"])
    result = _compute_running_totals(
        bucketed_points, changes, offsets, keys, totals
    ).select(*points.columns, *totals)
    return result if wanted is None else result.filter(wanted)


def counts_as_of(
    points: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    wanted: Column,
) -> DataFrame:
    """Return the keys and totals of `totals_as_of`, with each row representing `n_points` points.

    In a bucket without changes, all points have the bucket's initial totals, so they are only
    counted. Only points in buckets with changes are shuffled.
    """
    bucketed_points, changes, offsets = _prepare_as_of_buckets(
        points, changes, keys, totals, POINTS_PER_TASK
    )
    changed_buckets = offsets.filter("_changes > 0")
    unchanged_buckets = offsets.filter("_changes = 0")
    bucketed_points = bloom_prefilter(
        bucketed_points, changed_buckets, [*keys, "_piece"]
    )
    point_totals = _compute_running_totals(
        bucketed_points, changes, changed_buckets, keys, totals
    ).withColumn("_points", F.lit(1))
    counts = union_by_name(point_totals, unchanged_buckets).filter(wanted)
    return counts.select(*keys, *totals, F.col("_points").alias("n_points"))


def _prepare_as_of_buckets(
    points: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    points_per_task: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return both inputs with `_piece`, and offsets with `_points`, `_changes` and `_shares`."""
    bucketed_points = points.withColumns(
        {"_piece": time_bucket_id(), "_is_point": F.lit(True)}
    )
    changes = changes.withColumns({"_piece": time_bucket_id(), **_agg_inputs(totals)})
    changes = changes.select(*keys, "_piece", "ts", *totals)

    # Each salt value gets at least as many points as changes, so replication at most doubles a bucket.
    point_count = F.count("_is_point")
    change_count = F.count_if(F.isnull("_is_point"))
    salt_count = F.floor(point_count / F.greatest(F.lit(points_per_task), change_count))
    bucket_stats = (
        point_count.alias("_points"),
        change_count.alias("_changes"),
        salt_count.alias("_shares"),
    )
    offsets = _partition_offsets(
        union_by_name(bucketed_points, changes), keys, totals, F.asc, *bucket_stats
    )
    return bucketed_points, changes, truncate_lineage(offsets)


def _compute_running_totals(
    points: DataFrame,
    changes: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
) -> DataFrame:
    """Add `totals` to bucketed points; null for unchanged buckets missing from `offsets`."""
    bucket_keys = [*keys, "_piece"]
    updates = union_by_name(changes, offsets.drop("_points", "_changes", "_shares"))
    skewed_buckets = offsets.filter(F.col("_shares") > 1).select(
        *bucket_keys, "_shares"
    )
    if not skewed_buckets.isEmpty():
        points, updates = _salt_skewed_partitions(
            points, updates, truncate_lineage(skewed_buckets), bucket_keys
        )
        keys = [*keys, "_share"]

    # Nulls sort first, so a change is applied before points with the same timestamp.
    accumulated = _accumulate_within_partitions(
        union_by_name(points, updates), keys, totals, ["ts", "_is_point"], strict=False
    )
    return accumulated.filter("_is_point")


def _agg_inputs(totals: AggSpecs) -> dict[str, Column]:
    return {name: value for name, (_, value) in totals.items()}


def _partition_offsets(
    df: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    direction: Callable[[str], Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per bucket with its `extra_aggs` and the totals of the key's prior buckets."""
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(direction("_piece"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, "_piece")
        .agg(*build_merge_agg_exprs(totals), *extra_aggs)
        .withColumns(
            {
                name: agg_fn(name).over(preceding_buckets)
                for name, (agg_fn, _) in totals.items()
            }
        )
        .withColumn("_opening", F.lit(True))
    )


def _split_oversized_partitions(
    df: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    ts_col: str,
    direction: Callable[[str], Column],
    max_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Split buckets until each has at most `max_rows` rows or a single timestamp.

    Returns `df` with `_piece`, and the `_partition_offsets` with `_rows`. A bucket's ID is its
    start time in microseconds, so its sub-buckets sort between the adjacent buckets.
    """
    micros = F.unix_micros(ts_col)
    min_micros = F.col("_first")
    bucket_keys = [*keys, "_piece"]
    span = (F.max(micros) - F.min(micros) + 1).alias("_span")
    bucket_stats = F.count("*").alias("_rows"), F.min(micros).alias("_first"), span
    num_splits = F.greatest(F.lit(MIN_SPLITS_PER_BUCKET), 2 * F.col("_rows") / max_rows)
    rows = df.withColumn(
        "_piece", time_bucket_id(ts_col) * (TIME_BUCKET_SECONDS * MICROS_PER_SECOND)
    )
    while True:
        offsets = truncate_lineage(
            _partition_offsets(rows, keys, totals, direction, *bucket_stats)
        )
        oversized = offsets.filter((F.col("_rows") > max_rows) & (F.col("_span") > 1))
        if oversized.isEmpty():
            return rows, offsets.drop("_first", "_span")
        # Wrapping the keys in a struct makes the join null-safe.
        join_key = F.struct(*bucket_keys)
        width = F.ceil(F.col("_span") / num_splits)
        widths = truncate_lineage(
            oversized.select(
                join_key.alias("_place"), min_micros, width.alias("_width")
            )
        )
        rows = lookup_join(
            rows.withColumn("_place", join_key), widths, ["_place"], "left"
        )
        new_bucket_id = F.coalesce(
            micros - (micros - min_micros) % F.col("_width"), "_piece"
        )
        rows = rows.select(*df.columns, new_bucket_id.alias("_piece"))


def _accumulate_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    totals: AggSpecs,
    order: Sequence[Column | str],
    strict: bool,
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(F.desc("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    return (
        df.withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
        .filter(F.isnull("_opening"))
        .drop("_piece", "_opening")
    )


def _salt_skewed_partitions(
    points: DataFrame,
    updates: DataFrame,
    skewed_buckets: DataFrame,
    bucket_keys: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Salt the points in skewed buckets and replicate `updates` to every salt value (`_share`)."""
    # Duplicates differ only by input partition, which is stable across task retries.
    salted = points.withColumn("_salt", F.hash("ts", F.spark_partition_id()))
    point_salt = F.pmod("_salt", "_shares")
    all_salts = F.explode_outer(F.sequence(F.lit(0), F.col("_shares") - 1))
    return (
        lookup_join(salted, skewed_buckets, bucket_keys, "left").withColumn(
            "_share", point_salt
        ),
        lookup_join(updates, skewed_buckets, bucket_keys, "left").withColumn(
            "_share", all_salts
        ),
    )
