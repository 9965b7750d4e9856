"""Deterministic k-means whose result is independent of input partitioning.

MLlib samples its initial centroids per partition, so its result changes with the file layout. This
version builds many k-means++ initializations in parallel by hash-based sampling over all rows. Each
Lloyd iteration scores them on all rows and prunes the worse half, and the last remaining candidate
runs to convergence. Only centroids and their aggregates are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.functions.numeric import RELATIVE_TOLERANCE

NUM_INITIALIZATIONS = 32
# Stop iterating once at most this fraction of rows is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.001


def kmeans(
    points: DataFrame, keys: Sequence[str], features_col: str, num_features: int, k: int
) -> DataFrame:
    """Add `cluster`, from 0 to k - 1, and the `distance` to that cluster's centroid.

    `keys` uniquely identify a row and `features_col` is an array of `num_features` doubles.
    `points` is scanned several times. With k rows or fewer, each row gets its own cluster.
    """
    features = F.col(features_col)
    row_count = points.count()
    if row_count <= k:
        sorted_keys = points.agg(F.sort_array(F.collect_list(F.struct(*keys)))).scalar()
        position = F.array_position(sorted_keys, F.struct(*keys)).cast("int")
        return points.withColumns({"cluster": position - 1, "distance": F.lit(0.0)})

    mean = F.array(*(F.avg(features[i]) for i in range(num_features))).alias("mean")
    centroid_sets = _init_centroids(points, keys, features, num_features, k)
    while len(centroid_sets) > 1:
        centroid_sets = _update_and_prune_centroids(
            points, features, mean, centroid_sets
        )

    def distance_to(cluster: Column | str) -> Column:
        return F.sqrt(
            _squared_distance(features, F.get(_array_literal(centroids), cluster))
        )

    (centroids,), assigned = centroid_sets, None
    while True:
        nearest = _nearest(features, _array_literal(centroids))["index"]
        is_reassigned = F.lit(True)
        if assigned is not None:
            tolerance = RELATIVE_TOLERANCE * float(np.abs(centroids).max())
            is_reassigned = distance_to(assigned) - distance_to("cluster") > tolerance
        groups = points.withColumn("cluster", nearest).groupBy("cluster")
        groups = groups.agg(
            mean, F.count_if(is_reassigned).alias("misplaced")
        ).collect()
        if (
            sum(group.misplaced for group in groups)
            <= row_count * CONVERGENCE_TOLERANCE
        ):
            clustered = points.withColumn("cluster", assigned)
            return clustered.withColumn("distance", distance_to("cluster"))
        assigned = nearest
        for group in groups:
            centroids[group.cluster] = group.mean


def _array_literal(values: np.ndarray) -> Column:
    array_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(str(values.tolist())), array_type)


def _squared_distance(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest(features: Column, centroids: Column) -> Column:
    """Return the nearest centroid's squared distance (`cost`) and `index`; null if none exist."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(features, centroid).alias("cost"), index.alias("index")
        )

    return F.array_min(F.transform(centroids, score_centroid))


def _assign_nearest_centroids(
    points: DataFrame, features: Column, centroid_sets: np.ndarray
) -> DataFrame:
    """Repeat each row per centroid set (`_start`) and add its `_nearest` centroid in that set."""
    exploded = points.select(
        "*", F.posexplode(_array_literal(centroid_sets)).alias("_start", "_centres")
    )
    return exploded.withColumn("_nearest", _nearest(features, F.col("_centres")))


def _init_centroids(
    points: DataFrame, keys: Sequence[str], features: Column, num_features: int, k: int
) -> np.ndarray:
    """Sample k-means++ centroid sets, weighting rows by squared distance to earlier centroids."""
    centroid_sets = np.zeros((NUM_INITIALIZATIONS, 0, num_features))
    for step in range(k):
        uniform = (
            F.pmod(F.xxhash64("_start", F.lit(step), *keys), 2**52) + 0.5
        ) / 2**52
        # Weighted sampling via exponential variates: a row is chosen in proportion to its cost.
        priority = F.coalesce("_nearest.cost", F.lit(1.0)) / -F.log(uniform)
        groups = _assign_nearest_centroids(points, features, centroid_sets).groupBy(
            "_start"
        )
        samples = sorted(
            groups.agg(F.max_by(features, F.struct(priority, uniform))).collect()
        )
        centroid_sets = np.concatenate(
            [centroid_sets, [[vector] for _, vector in samples]], axis=1
        )
    return centroid_sets


def _update_and_prune_centroids(
    points: DataFrame, features: Column, mean: Column, centroid_sets: np.ndarray
) -> np.ndarray:
    """Run one Lloyd iteration on every centroid set and keep the half with the lowest cost."""
    groups = _assign_nearest_centroids(points, features, centroid_sets).groupBy(
        "_start", "_nearest.index"
    )
    cluster_stats = groups.agg(mean, F.count("*"), F.sum("_nearest.cost")).collect()
    updated_sets = centroid_sets.copy()
    costs = np.zeros(len(centroid_sets))
    for set_index, cluster, centroid, row_count, cost in cluster_stats:
        updated_sets[set_index, cluster] = centroid
        costs[set_index] += (
            cost
            - row_count * ((centroid_sets[set_index, cluster] - centroid) ** 2).sum()
        )
    # Tied sets label their clusters differently, so floating-point error must not break the tie.
    ranking = np.argsort(
        (costs / (centroid_sets.var() or 1)).astype(np.float32).round(9), kind="stable"
    )
    return updated_sets[np.sort(ranking[: len(centroid_sets) // 2])]
