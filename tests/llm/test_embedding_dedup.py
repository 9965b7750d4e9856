import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, make_df, collect_sorted_rows
from wattfold.llm.embedding_dedup import _BlockQuantizer, embedding_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_components(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= min_cosine) & (labels[:, None] == labels)
    min_ids = ids
    while not np.array_equal(
        next_ids := np.where(adjacency, min_ids, ids.max()).min(axis=1), min_ids
    ):
        min_ids = next_ids
    return list(
        zip(
            *(
                c.tolist()
                for c in (ids, adjacency.sum(axis=1) - 1, min_ids, min_ids == ids)
            )
        )
    )


@pytest.mark.parametrize(
    ("size", "min_cosine", "plan"),
    [
        (64, 0.93, {}),
        (64, 0.93, {"slice_numbers": 40 * 64, "cell_rows": 20}),
        (5, 0.98, {"block_dimensions": 2, "cell_rows": 20}),
    ],
)
def test_components_match_brute_force(spark, size, min_cosine, plan):
    rng = np.random.default_rng(3)
    # Scale the noise so that about half of the pairs in each cluster exceed the threshold.
    centroids = rng.normal(size=(60, size))[np.minimum(rng.integers(0, 90, 700), 59)]
    vectors = centroids + rng.normal(size=centroids.shape) * (1 / min_cosine - 1) ** 0.5
    vectors = np.concatenate(
        [vectors * rng.uniform(0.01, 100, (700, 1)), [vectors[0]] * 100]
    )
    ids = rng.permutation(800).tolist()
    labels = rng.integers(0, 2, 800).tolist()
    rows = list(zip(ids, vectors.tolist(), labels))
    components_df = embedding_components(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), min_cosine, **plan
    )
    assert_rows(components_df, brute_force_components(rows, min_cosine))


def test_multi_step_tile_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [
        (i, vector, 1) for i, vector in enumerate(rng.normal(size=(4_000, 8)).tolist())
    ]
    assert_rows(
        embedding_components(make_df(spark, EMBEDDINGS_SCHEMA, rows), 0.95, 4),
        brute_force_components(rows, 0.95),
    )


@pytest.mark.parametrize(("size", "min_cosine"), [(64, 0.93), (100, 0.9999), (3, 0.5)])
def test_quantization_preserves_pairs_near_threshold(spark, size, min_cosine):
    rng = np.random.default_rng(5)
    rows = []
    for label in range(150):
        first, orthogonal = np.linalg.qr(rng.normal(size=(size, 2)))[0].T
        cosine = min_cosine + (1e-6 if label % 2 else -1e-6)
        second = cosine * first + (1 - cosine**2) ** 0.5 * orthogonal
        rows += [
            (2 * label, first.tolist(), label),
            (2 * label + 1, second.tolist(), label),
        ]
    components_df = embedding_components(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), min_cosine
    )
    assert collect_sorted_rows(components_df, "vec_id", "n_links") == [
        (i, label % 2) for i, _, label in rows
    ]


def test_components_match_brute_force_when_quantization_clips(spark):
    quantizer = _BlockQuantizer(0.93, 8)
    rng = np.random.default_rng(6)
    # Use the direction that the quantizer's rotation maps to the first axis.
    centroid = np.sign(quantizer.encode(np.eye(64))[:, 0])
    vectors = centroid + rng.normal(size=(200, 64)) * (1 / 0.93 - 1) ** 0.5
    assert (quantizer.encode(vectors)[:, 0] == 127).all()
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    assert_rows(
        embedding_components(make_df(spark, EMBEDDINGS_SCHEMA, rows)),
        brute_force_components(rows, 0.93),
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (None, [1e30, 2e30], 1),
        (30, [1e-30, 2e-30], 1),
    ]
    rows += [(None, [-1.0, -2.0], 1)]
    connected = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    components_df = embedding_components(
        with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    assert_rows(components_df, [*singletons, *connected, (None, 0, None, True)])


def test_empty_table(spark):
    assert (
        collect_sorted_rows(embedding_components(make_df(spark, EMBEDDINGS_SCHEMA)))
        == []
    )
