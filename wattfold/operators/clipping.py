"""Sigma clipping for an outlier-robust mean and standard deviation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.operators.frames import lookup_join, union_by_name, with_computed_once
from wattfold.session import truncate_lineage

MAX_VALUES_IN_ROW = 4096
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    keys: list[str],
    column: str,
    num_stddevs: float = 3.0,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Per key, drop values more than `num_stddevs` from the mean, repeating until convergence.

    Returns the keys, the number of `passes` that removed values, the `kept` and `removed` counts,
    and the kept values' `mean` and `spread` (population standard deviation). Nulls are ignored.

    Values are first aggregated into a histogram. Sensors have a fixed resolution, so a key's
    histogram nearly always fits in one row and is clipped without another shuffle. Keys with more
    than `max_values_in_row` distinct values fall back to an equivalent distributed algorithm.
    """
    values = df.select(*keys, F.col(column).alias("value")).filter(F.isnotnull("value"))
    histogram = truncate_lineage(
        values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    )
    oversized_keys = (
        histogram.groupBy(keys)
        .count()
        .filter(F.col("count") > max_values_in_row)
        .select(keys)
    )

    if oversized_keys.isEmpty():
        clipped = _clip_in_row(histogram, keys, num_stddevs)
    else:
        clipped = union_by_name(
            _clip_in_row(
                lookup_join(histogram, oversized_keys, keys, "left_anti"),
                keys,
                num_stddevs,
            ),
            *_clip_in_passes(
                lookup_join(values, oversized_keys, keys, "left_semi"),
                keys,
                num_stddevs,
            ),
        )
    removed_count = F.col("total") - F.col("kept")
    return clipped.select(
        *keys, "passes", "kept", removed_count.alias("removed"), "mean", "spread"
    )


def _moments(bins: Column) -> Column:
    """Compute (kept, mean, spread) for a histogram using the weighted Welford algorithm."""

    def add_bin(acc: Column, entry: Column) -> Column:
        count = acc["kept"] + entry["copies"]
        delta = entry["value"] - acc["mean"]
        mean_shift = delta * (entry["copies"] / count)
        return F.struct(
            count.alias("kept"),
            (acc["mean"] + mean_shift).alias("mean"),
            (acc["squares"] + acc["kept"] * delta * mean_shift).alias("squares"),
        )

    def finalize(acc: Column) -> Column:
        stddev = F.sqrt(acc["squares"] / acc["kept"])
        return acc.withField("spread", stddev).dropFields("squares")

    initial_state = F.expr("named_struct('kept', 0L, 'mean', 0D, 'squares', 0D)")
    return F.aggregate(bins, initial_state, add_bin, finalize)


def _clip_in_row(
    histogram: DataFrame, keys: list[str], num_stddevs: float
) -> DataFrame:
    def build_state(bins: Column, passes: Column) -> Column:
        return F.struct(
            bins.alias("bins"), _moments(bins).alias("moments"), passes.alias("passes")
        )

    def clip_once(state: Column, _: Column) -> Column:
        bins, moments = state["bins"], state["moments"]

        def is_inlier(entry: Column) -> Column:
            return (
                F.abs(entry["value"] - moments["mean"])
                <= moments["spread"] * num_stddevs + _TOLERANCE
            )

        has_converged = is_inlier(bins[0]) & is_inlier(F.element_at(bins, -1))
        next_state = build_state(F.filter(bins, is_inlier), state["passes"] + 1)
        return F.when(has_converged, state).otherwise(next_state)

    bins_per_key = histogram.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("value", "copies"))).alias("bins"),
        F.sum("copies").alias("total"),
    )
    # Each pass removes at least one bin or is a no-op, so one pass per bin guarantees convergence.
    final_state = F.aggregate("bins", build_state(F.col("bins"), F.lit(0)), clip_once)
    clipped = with_computed_once(bins_per_key, final=final_state)
    return clipped.select(*keys, "total", "final.passes", "final.moments.*")


def _clip_in_passes(
    values: DataFrame, keys: list[str], num_stddevs: float
) -> list[DataFrame]:
    """Return one DataFrame per pass with the final statistics of the keys that converged in it.

    A key's retained values always form a range, so only its bounds are carried between passes.
    """
    values = truncate_lineage(values)
    value, mean = F.col("value"), F.col("mean")
    inlier_value = F.when(value.between(F.col("floor"), F.col("ceiling")), value)
    threshold = F.col("spread") * num_stddevs + _TOLERANCE
    new_bounds = {
        "floor": F.greatest("low", mean - threshold),
        "ceiling": F.least("high", mean + threshold),
    }
    has_no_outliers = (F.col("floor") == F.col("low")) & (
        F.col("ceiling") == F.col("high")
    )
    has_converged = has_no_outliers | (F.col("low") == F.col("high"))

    converged_dfs: list[DataFrame] = []
    active = values.withColumns(
        {"floor": F.lit(float("-inf")), "ceiling": F.lit(float("inf"))}
    )
    while True:
        statistics = truncate_lineage(
            active.groupBy(keys)
            .agg(
                F.count("*").alias("total"),
                F.count(inlier_value).alias("kept"),
                F.avg(inlier_value).alias("mean"),
                F.stddev_pop(inlier_value).alias("spread"),
                F.min(inlier_value).alias("low"),
                F.max(inlier_value).alias("high"),
            )
            .withColumns({**new_bounds, "passes": F.lit(len(converged_dfs))})
        )
        converged_dfs.append(statistics.filter(has_converged))
        active_bounds = statistics.filter(~has_converged).select(*keys, *new_bounds)
        if active_bounds.isEmpty():
            return converged_dfs
        active = lookup_join(values, active_bounds, keys)
