"""Tests for the report queries on sample tables and the pipeline on synthetic test cases."""

import hashlib
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_jaccard_join import brute_force_classes
from tests.llm.test_quality import METRIC_COLUMNS, reference_metrics
from tests.llm.test_repeated_passages import brute_force_remove_repeats
from tests.support import arrow_table, assert_rows, collect_sorted_rows
from wattfold.llm import queries
from wattfold.llm.tasks import materialize


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(data_dir / f"{table}.parquet"), *columns)


@pytest.fixture
def small(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture
def texts(small) -> list[tuple]:
    return read(small, "documents", "doc_id", "text")


def test_near_duplicate_classes(spark, small, texts):
    assert_rows(
        queries.near_duplicate_classes(spark, str(small)), brute_force_classes(texts)
    )


def test_repeated_passage_report(spark, small, texts):
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (_, kept_bytes, spans) in zip(
            texts, brute_force_remove_repeats(texts, 200, False)
        )
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_report(spark, str(small)))
        == expected
    )


def test_token_reports(spark, small, texts, library):
    encoded = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.byte_pair_digests(spark, str(small))) == [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, ids, text in encoded
    ]
    totals_df = (
        queries.paragraph_token_counts(spark, str(small))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert collect_sorted_rows(totals_df) == [
        (doc_id, len(ids)) for doc_id, ids, _ in encoded
    ]


def test_quality_verdicts_match_labels(spark, small, texts):
    verdicts = queries.quality_verdicts(spark, str(small)).toArrow()
    assert collect_sorted_rows(verdicts, "doc_id", *METRIC_COLUMNS) == [
        (i, *reference_metrics(t)) for i, t in texts
    ]
    labels = dict(read(small, "labels", "doc_id", "quality"))
    predictions = collect_sorted_rows(verdicts, "doc_id", "base_failed", "kept")
    matches = [
        is_kept == labels[i]
        for i, failed, is_kept in predictions
        if i in labels and not failed
    ]
    assert sum(matches) >= 0.97 * len(matches)


def test_language_accuracy_on_held_out_documents(spark, data_root):
    predictions_df = queries.language_predictions(
        spark, str(data_root / "sf0.01")
    ).filter("held_out")
    labels = read(data_root / "sf0.01", "documents", "doc_id", "lang")
    labels = [
        (doc_id, lang) for doc_id, lang in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    pairs = zip(
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred"), labels, strict=True
    )
    assert sum(predicted == expected for predicted, expected in pairs) >= 0.98 * len(
        labels
    )


def test_mixing_rates_approximate_targets_for_ground_truth_languages(spark, data_root):
    rates_df = queries.mixing_rates(spark, str(data_root / "sf0.01"))
    languages = dict(read(data_root / "sf0.01", "documents", "doc_id", "lang"))
    rows = collect_sorted_rows(rates_df, "doc_id", "domain", "n_tokens", "rate")
    total = sum(row[2] for row in rows)
    shares = dict.fromkeys(queries.DOMAIN_WEIGHTS, 0)
    for doc_id, domain, tokens, rate in rows:
        shares["poor" if domain == "poor" else languages[doc_id]] += (
            tokens * rate / total
        )
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.02)


def write_labels(data_dir: Path, rows: list[tuple]) -> None:
    labels = arrow_table("doc_id long, quality int, toxic int", rows)
    pq.write_table(labels, data_dir / "labels.parquet")


def test_small_source_is_upsampled_to_target(spark, rng, tmp_path):
    # Two synthetic sources with the same text: a 400:1 size ratio should be resampled to 20:1.
    text = random_text(rng, 50)
    rows = [(i, text, "en", "large" if i else "tiny") for i in range(401)]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    write_labels(tmp_path, [(0, 1, 0)])
    rates = dict(
        collect_sorted_rows(
            queries.mixing_rates(spark, str(tmp_path)), "source", "rate"
        )
    )
    assert rates == pytest.approx({"tiny": 401 / 21, "large": 401 / 420}, rel=1e-3)
    resampled_df = corpus_pipeline.mix_to_targets(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert resampled_df.filter("source = 'tiny'").count() in (19, 20)


def test_each_stage_transforms_previous_stage_output(spark, rng, tmp_path, library):
    rows = [
        (i, random_text(rng, 200, lang), lang, "web", 0)
        for i, lang in enumerate([*SYLLABLES] * 8)
    ]
    passage = rows[0][1][:400]
    unique_text = random_text(rng, 100)
    rows += [
        *((30, None), (31, ""), (32, "1234 5678")),
        *(
            (40, rows[1][1]),
            (41, replace_random_words(rng, rows[3][1], 1)),
            rows[2],
            (None, rows[4][1]),
        ),
        *(
            (50, f"{unique_text} {passage}"),
            (51, passage),
            (60, random_text(rng, 30_000)),
        ),
    ]
    write_labels(
        tmp_path, [*((i, 1, 0) for i in range(24)), (0, 1, 0), (None, 0, 0), (50, None)]
    )
    results = [with_clashing_columns(documents(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    docs, filtered_df, deduped_df, passage_deduped_df, resampled_df, tokens_df = results
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])

    assert filtered_df.count() == len(rows) - 3
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (i,) for i in (*range(24), 50, 51, 60)
    ]
    expected = [(*row[:2], 0) for row in rows[:24]] + [
        (50, f"{unique_text} ", len(unique_text) + 1)
    ]
    assert collect_sorted_rows(passage_deduped_df, "doc_id", "text", "n_chars") == [
        *expected,
        (*rows[-1], None),
    ]
    assert (
        set(collect_sorted_rows(resampled_df))
        < set(collect_sorted_rows(passage_deduped_df))
        and resampled_df.distinct().count() < resampled_df.count()
    )
    assert collect_sorted_rows(tokens_df, "doc_id", "n_tokens", "decoded_sha256") == [
        (doc_id, len(library.encode_ordinary(text)), sha256(text.encode()))
        for doc_id, text in collect_sorted_rows(resampled_df, "doc_id", "text")
    ]


@pytest.fixture
def odd_stage(spark, rng, tmp_path):
    """Return a function that runs one stage on edge-case rows that upstream stages would drop."""
    duplicate_row = (5, random_text(rng, 100), "en", "web", 0)
    rows = [
        (i, random_text(rng, 200, lang), lang, "web", 0)
        for i, lang in enumerate(SYLLABLES)
    ]
    rows += [
        (3, None, "en", "web", 0),
        (4, "", "en"),
        duplicate_row,
        duplicate_row,
        (6, random_text(rng, 30_000)),
    ]
    rows += [(None, random_text(rng, 100), "en"), (None, None)]
    write_labels(
        tmp_path, [(0, 1, 0), (1, 1, None), (2, 1, 0), (3, 0, 0), (5, None, None)]
    )
    docs = with_clashing_columns(documents(spark, rows))

    def run_stage(stage) -> tuple[list[tuple], list[tuple]]:
        result_df = stage(spark, docs, str(tmp_path))
        assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs.dtypes
        return collect_sorted_rows(docs), collect_sorted_rows(result_df)

    return run_stage


def test_language_stage_drops_only_edge_case_rows_without_letters(odd_stage):
    input_rows, output_rows = odd_stage(corpus_pipeline.identify_languages)
    assert output_rows == [row for row in input_rows if row[1]]


def test_near_duplicate_stage_drops_only_duplicate_edge_case_rows(odd_stage):
    input_rows, output_rows = odd_stage(corpus_pipeline.keep_one_of_each_group)
    assert output_rows == list(dict.fromkeys(input_rows)) != input_rows


def test_passage_stage_preserves_edge_case_rows(odd_stage):
    input_rows, output_rows = odd_stage(corpus_pipeline.cut_repeated_passages)
    assert output_rows == input_rows


@pytest.mark.filterwarnings("ignore:the targets are out of reach")
def test_mixing_stage_samples_only_edge_case_rows_with_words(odd_stage):
    input_rows, output_rows = odd_stage(corpus_pipeline.mix_to_targets)
    assert output_rows and set(output_rows) <= {row for row in input_rows if row[1]}


def test_tokenize_stage_encodes_all_edge_case_rows(odd_stage, library):
    input_rows, output_rows = odd_stage(corpus_pipeline.tokenize)
    assert Counter(
        (doc_id, count, digest) for doc_id, count, _, digest, _ in output_rows
    ) == Counter(
        (
            doc_id,
            len(library.encode_ordinary(text or "")),
            sha256((text or "").encode()),
        )
        for doc_id, text, *_ in input_rows
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.mixing_rates])
def test_empty_tables(spark, tmp_path, job):
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    write_labels(tmp_path, [])
    assert collect_sorted_rows(job(spark, str(tmp_path))) == []
