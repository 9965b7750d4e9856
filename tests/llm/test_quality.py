import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows
from wattfold.llm.hashed_ngrams import HashedNgrams
from wattfold.llm.quality import fit_likelihood_ratio, evaluate_quality

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_metrics_match_python_reference(spark, rng):
    fragments = [
        "a",
        "b",
        "é",
        "🙂",
        "#",
        "<>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "\x1c",
        "\x85",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a b c",
        "a b c",
        "a a a a",
        random_text(rng, 49),
        random_text(rng, 50),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(300)
    ]
    texts += [random_text(rng, 200_000)]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    quality_df = evaluate_quality(
        docs, fit_likelihood_ratio(documents(spark, []), docs)
    )
    expected = [
        (i, *(metrics := reference_metrics(text)), not metrics[-1], 0.0)
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(quality_df, "doc_id", *METRIC_COLUMNS, "kept", "log_ratio")
        == expected
    )


def test_score_is_mean_log_likelihood_ratio(spark):
    trusted_df = documents(spark, [(1, "aaab")])
    raw_df = documents(spark, [(1, "aaab"), (2, "bbbc")])
    model = fit_likelihood_ratio(
        trusted_df, raw_df, HashedNgrams(size=1), smoothing=0.5
    )
    a = math.log(0.5 * 2 + 0.5)
    b = math.log(0.5 * 0.5 + 0.5)
    c = math.log(0.5)
    scores = [
        score
        for _, score in collect_sorted_rows(
            evaluate_quality(raw_df, model), "doc_id", "log_ratio"
        )
    ]
    assert scores == pytest.approx([(3 * a + b) / 4, (3 * b + c) / 4], abs=1e-4)


def test_keeps_unseen_clean_text_and_rejects_spam_regardless_of_length(spark, rng):
    clean_texts = [random_text(rng, rng.choice([60, 600])) for _ in range(120)]
    # Simulate spam by corrupting clean texts.
    spam_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:10]]
    spam_texts += [text.replace(" ", " | ") for text in clean_texts[10:20]]
    docs = documents(spark, enumerate(clean_texts + spam_texts))
    model = fit_likelihood_ratio(docs.filter("doc_id < 60"), docs)
    results = collect_sorted_rows(
        evaluate_quality(docs, model), "doc_id", "kept", "log_ratio"
    )
    assert [is_kept for _, is_kept, _ in results] == [True] * 120 + [False] * 20
    assert results == collect_sorted_rows(
        evaluate_quality(docs.repartition(3), model), "doc_id", "kept", "log_ratio"
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            evaluate_quality(empty_df, fit_likelihood_ratio(empty_df, empty_df))
        )
        == []
    )
