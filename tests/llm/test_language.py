import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, documents, random_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows
from wattfold.llm.language import (
    identify_language,
    filter_known_languages,
    train_languages,
)
from wattfold.llm.training import NUM_STRATA, training_sample


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(content: str):
        padded = (None,) * order + tuple(content.encode())
        for end in range(order, len(padded)):
            yield [
                padded[end - length : end] for length in range(order, -1, -1)
            ], padded[end]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for example in training_texts for pair in iter_contexts(example)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture
def examples(rng) -> list[tuple]:
    return [
        (i, random_text(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, rng, examples, order):
    models = train_languages(documents(spark, examples), order)
    texts = [
        random_text(rng, 30, "fr"),
        "",
        "e",
        random_text(rng, 30) + " 日本\0" + random_text(rng, 5, "de"),
    ]
    expected = [
        [
            reference_code_length(
                [row[1] for row in examples if row[2] == lang], text, order
            )
            for lang in models.trees
        ]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))

    tree = models.trees["en"]
    for context in tree.levels[-1].contexts[:20]:
        assert np.exp2(
            -tree.bits(context << 9 | np.arange(1, 257))
        ).sum() == pytest.approx(1)


def test_prediction_and_filtering_handle_edge_case_rows(spark, rng, examples):
    models = train_languages(
        documents(spark, [*examples, (90, None, "xx"), (91, "no label", None)])
    )
    assert list(models.trees) == ["de", "en", "fr"]
    texts = [
        random_text(rng, 5, "de"),
        random_text(rng, 400_000, "fr"),
        "日本語の文章です。",
        "12 + 3",
        "",
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, [(i, text, "en") for i, text in enumerate(texts)])
    )
    predictions = collect_sorted_rows(
        identify_language(docs, models), "doc_id", "lang_pred", "score"
    )
    assert predictions[:2] == [(0, "de", 1.0), (1, "fr", 1.0)]
    assert predictions[2][1] in models.trees
    assert predictions[3:] == [(i, "und", 0.0) for i in (3, 4, 5)]

    filtered_df = filter_known_languages(docs.union(docs), models)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (i, "extra") for i in (0, 0, 1, 1)
    ]


def test_language_ties_break_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions_df = identify_language(docs, train_languages(docs))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_training_set(spark):
    models = train_languages(documents(spark, []))
    assert collect_sorted_rows(identify_language(documents(spark, []), models)) == []
    predictions_df = identify_language(documents(spark, [(1, "text")]), models)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("und",)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, rng):
    rows = [("large", random_text(rng, 20)[:100]) for _ in range(3_000)]
    rows += [("copies", "one text")] * 3_000
    examples_df = make_df(spark, "label string, text string", rows)
    sample = collect_sorted_rows(training_sample(examples_df, 20_000))
    assert sample == collect_sorted_rows(
        training_sample(examples_df.repartition(3), 20_000)
    )
    assert sample[0] == ("copies", "one text") != sample[1]
    assert (
        15_000 < sum(len(text) for _, text in sample[1:]) <= 20_000 + NUM_STRATA * 100
    )
