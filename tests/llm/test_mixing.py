import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, documents, random_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows, sql_settings
from wattfold.llm.mixing import (
    fit_mixture,
    resample,
    tempered_source_weights,
    train_domains,
    with_rates,
)

LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [(random_text(rng, 100, lang), lang) for lang in list(SYLLABLES) * 10]
    return train_domains(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, "xx"), ("no domain", None)])
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for doc_id, lang in enumerate(rng.choices(["en", "de", "fr"], [7, 2, 1], k=1_500)):
        text = f"{random_text(rng, rng.randint(20, 60), lang)} {random_text(rng, rng.choice([0, 0, 20]), 'de')}"
        rows.append(
            (doc_id, text, lang, rng.choice(["hot", "hot", "hot", "small", None]))
        )
    rows += [(None, None), (-1, ""), rows[0], (-2, random_text(rng, 3_000))]
    return with_clashing_columns(documents(spark, rows))


def expected_tokens(rates_df) -> tuple[np.ndarray, Counter, np.ndarray]:
    rows = collect_sorted_rows(rates_df, "n_tokens", "rate", "posteriors", "source")
    by_source = Counter()
    for tokens, rate, _, source in rows:
        by_source[source] += tokens * rate
    total = sum(tokens for tokens, *_ in rows)
    by_domain = sum(
        tokens * rate * np.array(posteriors) for tokens, rate, posteriors, _ in rows
    )
    shares = Counter({source: tokens / total for source, tokens in by_source.items()})
    return by_domain / total, shares, np.array([rate for _, rate, *_ in rows])


def test_posteriors_are_confident_for_single_domain_and_uncertain_for_mixed_text(
    classifier, rng
):
    texts = [
        random_text(rng, 50, "fr"),
        f"{random_text(rng, 420, 'de')} {random_text(rng, 500)}",
        None,
    ]
    pure, mixed, empty = classifier.posteriors(pa.array(texts))
    assert classifier.domains == ("de", "en", "fr")
    assert (
        pure[2] > 0.999
        and 0.01 < mixed[0] < 0.99
        and empty == pytest.approx([1 / 3] * 3)
    )


def test_expected_totals_meet_domain_and_source_targets(docs, classifier):
    weights = {"de": 3, "en": 4, "fr": 2, "unlearned": 5}
    mixture = fit_mixture(
        docs, classifier, weights, {"hot": 1, "small": 1, None: 1, "absent": 9}, 0.9
    )
    by_domain, by_source, rates = expected_tokens(with_rates(docs, mixture))
    assert by_domain == pytest.approx([0.3, 0.4, 0.2], abs=2e-4)
    assert by_source == pytest.approx({"hot": 0.3, "small": 0.3, None: 0.3}, abs=2e-4)
    assert rates.min() >= 0


def test_targets_are_met_with_rates_at_both_bounds(docs, classifier):
    # Derive the targets from known sampling rates to guarantee that they are feasible.
    rank = F.expr(
        "decode(lang, 'de', 2, 'fr', 1, 0) + decode(source, 'hot', 0, 'small', 2, 1)"
    )
    known_rate = F.least(F.greatest(0.6 * rank - 0.5, F.lit(0.01)), F.lit(0.99))
    baseline_df = with_rates(docs, fit_mixture(docs, classifier, {}))
    by_domain, by_source, _ = expected_tokens(
        baseline_df.withColumn("rate", known_rate)
    )
    weights = dict(zip(classifier.domains, by_domain))
    mixture = fit_mixture(
        docs, classifier, weights, by_source, by_domain.sum(), max_rate=1
    )
    actual_by_domain, _, rates = expected_tokens(
        with_rates(docs, mixture).filter("n_tokens > 0")
    )
    assert actual_by_domain == pytest.approx(by_domain, abs=2e-4)
    assert 0 <= rates.min() < 1e-4 and rates.max() == 1


def test_targets_reported_unreachable_are_provably_infeasible(docs, classifier):
    weights = {"de": 0.55, "en": 0.33, "fr": 0.12}
    sources = {"hot": 1, "small": 1, None: 1}
    with pytest.warns(UserWarning, match="out of reach"):
        mixture = fit_mixture(
            docs, classifier, weights, sources, budget=0.4, max_rate=1
        )
    rows = collect_sorted_rows(
        with_rates(docs, mixture), "n_tokens", "posteriors", "source"
    )
    tokens = np.array(
        [[n * x for x in (*p, *(s == name for name in sources))] for n, p, s in rows]
    )
    # Projected onto the final direction, the targets exceed what any rates in [0, 1] can achieve.
    fitted = {row.source: row for row in mixture.sources.collect()}
    direction = [
        *mixture.descent.steps[-1][1],
        *(fitted[name].terms[-1] for name in sources),
    ]
    targets = np.array([*mixture.targets, *(fitted[name].target for name in sources)])
    assert np.maximum(tokens @ direction, 0).sum() < targets @ direction


def test_unreachable_targets_warn(docs, classifier):
    with pytest.warns(UserWarning, match="out of reach"):
        mixture = fit_mixture(docs, classifier, {"fr": 1}, max_rate=2)
    rates_df = with_rates(docs, mixture)
    assert collect_sorted_rows(
        rates_df.filter("posteriors[2] > 0.99").select("rate").distinct()
    ) == [(2.0,)]


def test_resampling_preserves_columns_and_is_independent_of_partitioning(
    docs, classifier
):
    mixture = fit_mixture(docs, classifier, {"de": 1, "en": 1, "fr": 1}, budget=0.6)
    resampled_df = resample(docs, mixture)
    assert resampled_df.columns == docs.columns
    assert collect_sorted_rows(resampled_df) == collect_sorted_rows(
        resample(docs.repartition(3), mixture)
    )
    by_domain, _, _ = expected_tokens(
        with_rates(resampled_df, mixture).withColumn("rate", F.lit(1.0))
    )
    assert by_domain == pytest.approx([1 / 3] * 3, abs=0.06)


def test_source_weights_are_tempered(spark):
    rows = [
        (1, "x" * 16, "en", "a"),
        (2, "x" * 9, "en", "b"),
        (3, "x" * 4, "en", None),
        (4, None, "en", "c"),
    ]
    weights_df = tempered_source_weights(documents(spark, rows))
    assert dict(collect_sorted_rows(weights_df)) == {"a": 4, "b": 3, None: 2}


@pytest.mark.parametrize("broadcast_bytes, tolerance", [("10m", 1e-4), ("-1", 0.5)])
def test_per_source_targets_are_met_with_many_skewed_sources(
    spark, classifier, rng, broadcast_bytes, tolerance
):
    # Synthetic sources with the same content and sizes ranging from 1 to 100.
    sizes = {f"site{i}": 1 + i % 9 for i in range(300)} | {"large": 100, "": 2, None: 4}
    texts = [(random_text(rng, 20, lang), lang) for lang in SYLLABLES]
    rows = [
        (0, *text, source) for source, size in sizes.items() for text in texts * size
    ]
    docs = documents(spark, rows).repartition(3)
    weights = {"de": 3, "en": 5, "fr": 2}
    with sql_settings(spark, {"autoBroadcastJoinThreshold": broadcast_bytes}):
        source_weights_df = tempered_source_weights(docs)
        mixture = fit_mixture(
            docs, classifier, weights, source_weights_df, tolerance=tolerance
        )
        by_domain, by_source, _ = expected_tokens(with_rates(docs, mixture))
    sqrt_sum = sum(size**0.5 for size in sizes.values())
    assert by_source == pytest.approx(
        {name: n**0.5 / sqrt_sum for name, n in sizes.items()}, rel=1e-3
    )
    assert by_domain == pytest.approx([0.3, 0.5, 0.2], abs=tolerance)


def test_unweighted_sources_share_null_source_weight(docs, classifier):
    mixture = fit_mixture(docs, classifier, {}, {"hot": 1, None: 1})
    _, by_source, _ = expected_tokens(with_rates(docs, mixture))
    assert by_source["small"] + by_source[None] == pytest.approx(0.5, abs=2e-4)


def test_empty_tables(spark, classifier):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some words")])
    assert (
        collect_sorted_rows(
            resample(empty_df, fit_mixture(empty_df, classifier, {"en": 1}))
        )
        == []
    )
    untrained = train_domains(make_df(spark, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        resample(single_doc_df, fit_mixture(single_doc_df, untrained, {"en": 1})),
        "doc_id",
    ) == [(1,)]
