import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from wattfold.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_classes,
    similar_pairs,
)
from wattfold.llm.minhash import Similarity, prune_pairs


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_links(rows: list[tuple]) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(row[1]) for row in rows]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    }


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    edges = brute_force_links(rows)
    components = [{i} for i in range(len(rows))]
    for i, j in edges:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    return [
        (
            row[0],
            min(
                (rows[j][0] for j in components[i] if rows[j][0] is not None),
                default=None,
            ),
            sum(i in edge for edge in edges),
        )
        for i, row in enumerate(rows)
    ]


@pytest.fixture
def corpus(rng) -> list[tuple]:
    base_text = random_text(rng, 150)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 60_000)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(60)),
        *(f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(40)),
        *(" ".join(numbered_words[i : i + 100]) for i in range(0, 300, 8)),
        *(random_text(rng, 40) for _ in range(20)),
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j"),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            base_text.upper().replace(" ", "\n\t"),
        ),
        *("two words", "Two  words ", "two", None, None, "", " \n", ""),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[110],
        (None, base_text),
        (None, "alone"),
        (rows[1][0], "same id"),
    ]


@pytest.mark.parametrize("slice_rows", [8, 256])
def test_classes_match_brute_force(spark, corpus, slice_rows):
    docs = with_clashing_columns(documents(spark, corpus))
    assert_rows(
        jaccard_classes(docs, slice_rows=slice_rows), brute_force_classes(corpus)
    )


def test_similar_pairs_returns_exact_jaccard_similarity(spark, corpus):
    rows = list(enumerate(sorted({text for _, text in corpus if text})))
    expected = [(*pair, jaccard) for pair, jaccard in brute_force_links(rows).items()]
    assert any(jaccard == 0.8 for *_, jaccard in expected)
    assert_rows(similar_pairs(documents(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rng):
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    rows = [
        (5, text),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "key") == [
        (i, "extra") for i in (3, 7, 8, 9)
    ]


def test_empty_table(spark):
    assert collect_sorted_rows(jaccard_classes(documents(spark, []))) == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for matches in (12, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert Similarity().posterior(32)[matches] == pytest.approx(tail, rel=1e-4)


def test_signature_matches_are_binomial_and_pruning_drops_only_dissimilar_pairs(rng):
    def make_text_pair(num_shared: int) -> list[str]:
        words = [str(rng.random()) for _ in range(100)]
        num_exclusive = (100 - num_shared) // 2
        return [
            " ".join(words[: num_shared + num_exclusive]),
            " ".join(words[num_exclusive:]),
        ]

    similarity = Similarity(words=1)
    texts = [
        text
        for num_shared in [80] * 500 + [30] * 500
        for text in make_text_pair(num_shared)
    ]
    signatures = np.array(similarity.signatures(pa.array(texts)).to_pylist())
    hashes = signatures.view(np.uint16)
    left_idx = np.arange(0, 2000, 2)
    matches = (hashes[left_idx] == hashes[left_idx + 1]).sum(axis=1)[:500]
    assert matches.mean() == pytest.approx(128 * 0.8, abs=0.8)
    assert matches.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.25)
    retained_idx, _ = prune_pairs(
        signatures, left_idx, left_idx + 1, similarity.required_matches()
    )
    assert retained_idx.tolist() == left_idx[:500].tolist()
