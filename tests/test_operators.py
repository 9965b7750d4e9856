"""Compare operators with brute-force implementations on small random datasets with many ties."""

import math
import random
import statistics
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, make_df, collect_sorted_rows
from wattfold.operators import membership, sessions
from wattfold.operators.clipping import sigma_clip
from wattfold.operators.components import connected_components
from wattfold.operators.intervals import (
    cover_counts,
    covered_points,
    overlap_seconds,
    aggregate_within_radius,
)
from wattfold.operators.kmeans import kmeans
from wattfold.operators.ordered import (
    aggregate_by_timestamp,
    running,
    totals_as_of,
    with_previous_ts,
)
from wattfold.operators.ranking import (
    latest_per_key,
    lower_median,
    top_per_key,
    trailing_hours,
)
from wattfold.operators.series import resample_mean, time_spine

POINTS_SCHEMA = "key string, ts timestamp, value bigint"
SPANS_SCHEMA = "key string, first_ts timestamp, last_ts timestamp"


def random_points(seed, count, step=30, keys=("a", "a", "b", None)):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), at(step * rng.randint(0, 150)), rng.randint(-9, 9))
        for _ in range(count)
    ]


def deduplicate_points(points):
    return list({point[:2]: point for point in points}.values())


def total(values):
    values = list(values)
    return sum(values) if values else None


def sum_agg_specs():
    return {"total": (F.sum, F.col("value"))}


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_running_totals_carry_across_time_buckets(spark, backward, strict):
    points = deduplicate_points(random_points(1, 120))

    def is_in_window(ts, current_ts):
        return not strict if ts == current_ts else (ts > current_ts) == backward

    expected = [
        (
            *row,
            total(
                v for key, ts, v in points if key == row[0] and is_in_window(ts, row[1])
            ),
        )
        for row in points
    ]
    df = make_df(spark, POINTS_SCHEMA, points)
    assert_rows(
        running(df, ["key"], sum_agg_specs(), backward=backward, strict=strict),
        expected,
    )


def test_previous_timestamp_spans_multi_year_gaps(spark):
    expected = [("a", at(), None), ("a", at(days=900), at()), ("b", at(1), None)]
    df = make_df(spark, "key string, ts timestamp", [row[:2] for row in expected])
    assert_rows(with_previous_ts(df, ["key"]), expected)


@pytest.mark.parametrize("points_per_task", [1_000_000, 3])
def test_as_of_totals_with_and_without_salting(spark, points_per_task):
    points = random_points(2, 200) + [("a", at(900), 0)] * 100
    changes = random_points(3, 40) + [("a", at(900), 5)]
    expected = [
        (*row, total(v for key, ts, v in changes if key == row[0] and ts <= row[1]))
        for row in points
    ]
    dfs = make_df(spark, POINTS_SCHEMA, points), make_df(spark, POINTS_SCHEMA, changes)
    assert_rows(totals_as_of(*dfs, ["key"], sum_agg_specs(), points_per_task), expected)


@pytest.mark.parametrize("points_per_task", [1_000_000, 20])
def test_aggregate_by_timestamp_with_and_without_preaggregation(spark, points_per_task):
    points = random_points(14, 200) + [("a", at(900), 1)] * 100

    def expected_row(key, row_ts):
        next_ts = min(
            (ts for k, ts, _ in points if k == key and ts > row_ts), default=None
        )
        return (
            key,
            row_ts,
            total(v for k, ts, v in points if (k, ts) == (key, row_ts)),
            next_ts,
        )

    result_df = aggregate_by_timestamp(
        make_df(spark, POINTS_SCHEMA, points), ["key"], sum_agg_specs(), points_per_task
    )
    assert_rows(
        result_df, [expected_row(*row[:2]) for row in deduplicate_points(points)]
    )


def random_spans(seed, count):
    rng = random.Random(seed)
    starts = [(rng.choice("ab"), 30 * rng.randint(0, 150)) for _ in range(count)]
    return [
        (key, at(start), at(start + 30 * rng.randint(0, 25))) for key, start in starts
    ]


@pytest.mark.parametrize("bits_per_key", [membership.BITS_PER_KEY, 64])
def test_cover_counts_match_brute_force_with_saturated_filter(
    spark, monkeypatch, bits_per_key
):
    monkeypatch.setattr(membership, "BITS_PER_KEY", bits_per_key)
    monkeypatch.setattr(membership, "ADDRESS_BITS", 1)
    points = random_points(4, 300) + [
        (key, at(hours=h), 0) for key in "abb" for h in range(2, 30)
    ]
    spans = [
        *random_spans(5, 20),
        ("b", at(3000), None),
        ("b", at(hours=3), at(hours=9)),
    ]
    depth_counts = Counter(
        (
            key,
            sum(
                k == key and start < ts and (not end or ts < end)
                for k, start, end in spans
            ),
        )
        for key, ts, _ in points
    )
    dfs = make_df(spark, POINTS_SCHEMA, points), make_df(spark, SPANS_SCHEMA, spans)
    counts_df = cover_counts(*dfs, ["key"], "first_ts", "last_ts")
    expected = [
        (key, depth, count) for (key, depth), count in depth_counts.items() if depth
    ]
    assert_rows(counts_df.groupBy("key", "covers").sum("n_points"), expected)


def test_covered_points_exclude_interval_endpoints(spark):
    points = random_points(4, 300)
    spans = [*random_spans(5, 20), ("b", at(3000), None)]

    def count_spans(key, ts):
        return sum(
            k == key and start < ts and (not end or ts < end) for k, start, end in spans
        )

    dfs = make_df(spark, POINTS_SCHEMA, points), make_df(spark, SPANS_SCHEMA, spans)
    covered_df = covered_points(*dfs, ["key"], "first_ts", "last_ts")
    assert_rows(
        covered_df,
        [(*row, count_spans(*row[:2])) for row in points if count_spans(*row[:2])],
    )


def test_overlap_counts_shared_time_once(spark):
    left = random_spans(6, 12)
    right = [*random_spans(7, 12), ("a", at(4000), None)]

    def covered_seconds(spans, key):
        ranges = [(start, end or at(9000)) for k, start, end in spans if k == key]
        return {t for t in range(9000) if any(a <= at(t) < b for a, b in ranges)}

    expected = [
        (key, len(covered_seconds(left, key) & covered_seconds(right, key)))
        for key in "ab"
    ]
    dfs = make_df(spark, SPANS_SCHEMA, left), make_df(spark, SPANS_SCHEMA, right)
    assert_rows(overlap_seconds(*dfs, ["key"]), expected)


def test_aggregate_within_radius_includes_both_bounds(spark):
    points = random_points(8, 150, step=10, keys="ab")
    anchors = [
        row[:2] for row in deduplicate_points(random_points(9, 80, step=10, keys="abc"))
    ]

    def values_within_radius(key, anchor_ts):
        return (
            v
            for k, ts, v in points
            if k == key and abs(ts - anchor_ts).total_seconds() <= 30
        )

    dfs = make_df(spark, POINTS_SCHEMA, anchors), make_df(spark, POINTS_SCHEMA, points)
    expected = [(*anchor, total(values_within_radius(*anchor))) for anchor in anchors]
    assert_rows(aggregate_within_radius(*dfs, ["key"], 30, sum_agg_specs()), expected)


@pytest.mark.parametrize("cells_per_block", [1, 2, 5, 4096])
def test_sessions_do_not_depend_on_block_boundaries(
    spark, monkeypatch, cells_per_block
):
    monkeypatch.setattr(sessions, "CELLS_PER_BLOCK", cells_per_block)
    points, expected = random_points(10, 260), []
    for key, ts, value in sorted(points, key=lambda row: (row[0] or "", row[1])):
        if (
            expected
            and expected[-1][0] == key
            and (ts - expected[-1][2]).total_seconds() <= 60
        ):
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + value)
        else:
            expected.append((key, ts, ts, value))
    assert_rows(
        sessions.sessionize(
            make_df(spark, POINTS_SCHEMA, points), ["key"], 60, sum_agg_specs()
        ),
        expected,
    )


def test_latest_per_key_preserves_nulls_and_respects_as_of(spark):
    df = make_df(
        spark, POINTS_SCHEMA, [("a", at(0), 1), ("a", at(5), None), ("b", at(9), 2)]
    )
    assert_rows(latest_per_key(df, ["key"]), [("a", at(5), None), ("b", at(9), 2)])
    assert_rows(latest_per_key(df, ["key"], as_of=at(0)), [("a", at(0), 1)])


def test_top_per_key_and_trailing_hours(spark):
    df = make_df(
        spark,
        POINTS_SCHEMA,
        [("a", at(hours=h), h) for h in range(4)] + [("b", at(), 7)],
    )
    top_df = top_per_key(df, ["key"], [F.desc("value")], 2, "rank")
    assert collect_sorted_rows(top_df, "key", "rank", "value") == [
        ("a", 1, 3),
        ("a", 2, 2),
        ("b", 1, 7),
    ]
    assert collect_sorted_rows(trailing_hours(df, ["key"], 2), "value") == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]


def test_resampling_includes_empty_bins(spark):
    samples = [
        (at(0), 100.0),
        (at(120), 200.0),
        (at(600), 120.0),
        (at(900), math.nan),
        (None, 1.0),
    ]
    bins_df = resample_mean(
        make_df(spark, "ts timestamp, mw double", samples), [], ["mw"]
    )
    assert_rows(
        bins_df,
        [(at(0), 2, 150), (at(300), 0, None), (at(600), 1, 120), (at(900), 0, None)],
    )


def test_time_spine_is_contiguous_across_chunks(spark):
    spans_df = make_df(
        spark,
        SPANS_SCHEMA,
        [("a", at(), at(days=40)), ("b", at(600), at()), ("c", at(), None)],
    )
    spine_df = time_spine(spans_df, "first_ts", "last_ts", "ts")
    assert collect_sorted_rows(spine_df, "key", "ts") == [
        ("a", at(300 * n)) for n in range(40 * 288 + 1)
    ]


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(11)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((399, n) for n in range(300, 400)),
    ]
    edges += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(connected_components(make_df(spark, "a int, b int", edges)), expected)


@pytest.mark.parametrize("max_values_in_row", [4096, 20, 0])
def test_in_row_and_distributed_sigma_clipping_agree(spark, max_values_in_row):
    rng = random.Random(12)
    samples = {
        "noisy": [round(rng.gauss(240, 1.5), 1) for _ in range(400)]
        + [0.0, 180.0, 225.0, 1e12],
        "one at a time": [1.0] * 50 + [10.0**power for power in range(1, 7)],
        "constant": [240.1] * 7,
        "single": [3.0],
    }

    def reference_clip(values):
        retained, passes = values, 0
        while True:
            mean, stddev = statistics.fmean(retained), statistics.pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if inliers == retained:
                return passes, len(retained), len(values) - len(retained), mean, stddev
            retained, passes = inliers, passes + 1

    rows = [
        (key, value) for key, values in samples.items() for value in (*values, None)
    ]
    df = make_df(spark, "key string, volts double", [*rows, ("unmeasured", None)])
    result_df = sigma_clip(df, ["key"], "volts", max_values_in_row=max_values_in_row)
    assert_rows(
        result_df, [(key, *reference_clip(values)) for key, values in samples.items()]
    )
    assert result_df.filter("key = 'constant'").first().spread == 0


def collect_kmeans_rows(spark, vectors, partitions=4):
    points_df = make_df(spark, "id int, vector array<double>", enumerate(vectors))
    return collect_sorted_rows(
        kmeans(points_df.repartition(partitions), ["id"], "vector", 2, 4)
    )


def test_kmeans_finds_small_distant_cluster_regardless_of_partitioning(spark):
    centres = np.repeat([[0, 0], [4, 0], [0, 4], [90, 90]], [900, 600, 400, 2], axis=0)
    vectors = centres + np.random.default_rng(13).normal(0, 0.3, centres.shape)
    result = collect_kmeans_rows(spark, vectors.tolist())
    labels = np.array([row[2] for row in result])
    assert sorted(np.bincount(labels)) == [2, 400, 600, 900]
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in labels])
    assert np.allclose(
        [row[3] for row in result], np.linalg.norm(vectors - centroids, axis=1)
    )
    assert_rows(collect_kmeans_rows(spark, vectors.tolist(), partitions=7), result)


def test_kmeans_with_few_or_identical_rows(spark):
    assert [row[2:] for row in collect_kmeans_rows(spark, [[1.0, 1.0]] * 3)] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert {row[2:] for row in collect_kmeans_rows(spark, [[1.0, 1.0]] * 9)} == {(0, 0)}


def test_kmeans_converges_on_large_imbalanced_dataset(spark):
    rng = np.random.default_rng(5)
    true_labels = np.repeat(np.arange(4), [3_000, 800, 150, 12])
    centres = rng.normal(size=(4, 24)) * [[1], [1], [2], [8]]
    vectors = centres[true_labels] + rng.normal(0, 0.45, (len(true_labels), 24))
    points_df = make_df(
        spark, "id int, vector array<double>", enumerate(vectors.tolist())
    )
    first_run, second_run = (
        collect_sorted_rows(kmeans(points_df.repartition(n), ["id"], "vector", 24, 4))
        for n in (3, 8)
    )
    assert_rows(first_run, second_run)

    labels = np.array([row[2] for row in first_run])
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.99
    assert ((vectors - centroids[labels]) ** 2).sum() <= 0.35 * vectors.var(
        axis=0
    ).sum() * len(true_labels)


def test_splitting_dense_buckets_preserves_running_totals(spark):
    points_df = make_df(
        spark, POINTS_SCHEMA, deduplicate_points(random_points(11, 300, step=0.37))
    )
    agg_specs = {"total": (F.sum, F.col("value"))}
    split_df, unsplit_df = (
        running(points_df, ["key"], agg_specs, points_per_task=limit)
        for limit in (2, None)
    )
    assert_rows(split_df, unsplit_df)


@pytest.mark.parametrize("address_bits", [1, 20])
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(membership, "ADDRESS_BITS", address_bits)
    monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", 0)
    left_df = spark.range(3_000)
    right_df = spark.range(0, 9_000, 3)
    filtered_df = membership.bloom_prefilter(left_df, right_df, ["id"])
    assert filtered_df.filter("id % 3 = 0").count() == 1_000
    assert filtered_df.count() == (3_000 if address_bits == 1 else 1_000)
    assert_rows(
        membership.bloom_anti_join(left_df, right_df, ["id"]),
        left_df.filter("id % 3 > 0"),
    )


@pytest.mark.parametrize("address_bits", [1, 20])
def test_anti_join_keeps_null_keys_and_unmatched_duplicates(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(membership, "ADDRESS_BITS", address_bits)
    monkeypatch.setattr(membership, "MAX_BROADCAST_KEYS", 0)
    right_df = make_df(spark, "id bigint", zip([None, 0, *range(0, 3_000, 3)]))
    unmatched = [(None, "a"), (None, "a"), (1, None), (1, None), (2, "")]
    left_df = make_df(
        spark, "id bigint, note string", [*unmatched, (0, "b"), (0, "b"), (3, None)]
    )
    assert_rows(membership.bloom_anti_join(left_df, right_df, ["id"]), unmatched)
    assert membership.bloom_anti_join(left_df.limit(0), right_df, ["id"]).isEmpty()


@pytest.mark.parametrize(
    "values", [[None], [5, None, 7], [-3, 2**40, 2**40 + 1, 2**40 + 1, 2**62]]
)
def test_lower_median(spark, values):
    non_null_values = [value for value in values if value is not None]
    median = lower_median(make_df(spark, "value bigint", zip(values)), F.col("value"))
    assert median == (
        statistics.median_low(non_null_values) if non_null_values else None
    )
