import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows
from wattfold.llm.token_attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
)

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, stop: int>>"


def brute_force_token_counts(
    tokenizer, text: str, sections: list[tuple], rule: str
) -> list[float]:
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    counts, byte_offset = [0.0] * len(sections), 0
    for token in tokenizer.decode_tokens_bytes(tokenizer.encode_ordinary(text)):
        char_indices = sorted(set(byte_to_char[byte_offset : byte_offset + len(token)]))
        byte_offset += len(token)
        overlaps = [
            sum(start <= i < stop for i in char_indices) for _, start, stop in sections
        ]
        for index, (_, start, stop) in enumerate(sections):
            counts[index] += {
                "proportional": overlaps[index] / len(char_indices),
                "first_character": start <= char_indices[0] < stop,
                "largest_overlap": overlaps[index] > 0
                and index == overlaps.index(max(overlaps)),
            }[rule]
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_matches_brute_force(spark, rng, vocabulary, library, rule):
    rows = []
    for doc_id in range(60):
        text = (
            f"{random_text(rng, 8, 'fr')} 日本語🙂 international {random_text(rng, 8)}"
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 40)))
        spans = [
            (f"s{i}", *span)
            for i, span in enumerate(zip(boundaries, boundaries[1:]))
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, spans))
    counts_df = attribute_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows), vocabulary, F.col("sections"), rule
    )
    results = collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "n_unassigned", "sections"
    )
    for (_, text, spans), (_, total, unassigned, sections) in zip(
        rows, results, strict=True
    ):
        token_counts = [section["tokens"] for section in sections]
        assert token_counts == pytest.approx(
            brute_force_token_counts(library, text, spans, rule)
        )
        assert total == len(library.encode_ordinary(text))
        assert total == pytest.approx(sum(token_counts) + unassigned)


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    records_df = make_df(
        spark,
        "title string, note string, body string",
        [("The inter", None, "national")],
    )
    text, sections = concat_fields(
        "", **{name: F.col(name) for name in records_df.columns}
    )
    result = attribute_tokens(
        records_df.withColumn("text", text), vocabulary, sections
    ).first()
    assert result.n_tokens == 2
    expected = [("title", 0, 9, 1, 1), ("note", 9, 9, 0, 0), ("body", 9, 17, 1, 1)]
    assert list(map(tuple, result.sections)) == expected


def test_malformed_sections_are_sorted_and_clamped(spark, vocabulary):
    malformed_sections = [("late", 5, 99), ("early", None, 7), ("reversed", 3, 1)]
    rows = [
        (1, "one two three", malformed_sections),
        (2, "one two", None),
        (3, None, [None]),
    ]
    counts_df = attribute_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows), vocabulary, F.col("sections")
    )
    first, second, third = counts_df.orderBy("doc_id").collect()
    expected = [("early", 0, 7, 2, 0), ("reversed", 7, 7, 0, 0), ("late", 7, 13, 1, 0)]
    assert list(map(tuple, first.sections)) == expected
    assert (second.sections, second.n_unassigned) == ([], 2)
    assert (third.n_tokens, tuple(third.sections[0])) == (0, (None, 0, 0, 0, 0))


def test_paragraph_token_counts_sum_to_total_for_edge_cases(
    spark, rng, vocabulary, library
):
    texts = [
        None,
        "",
        "\n\nlate start",
        "a\nb\n\nc",
        "a\nb\n\nc",
        random_text(rng, 90_000).replace(".", "\n"),
    ]
    docs_df = documents(spark, [*enumerate(texts), (9, " " * 1_100_000)])
    counts_df = attribute_tokens(with_clashing_columns(docs_df), vocabulary)
    results = collect_sorted_rows(counts_df, "doc_id", "n_tokens", "sections", "row")
    expected_totals = [len(library.encode_ordinary(text or "")) for text in texts] + [
        1_100_000
    ]
    assert [(total, extra) for _, total, _, extra in results] == [
        (n, "extra") for n in expected_totals
    ]
    assert [
        sum(section["tokens"] for section in sections) for _, _, sections, _ in results
    ] == expected_totals
    assert [section["name"] for section in results[3][2]] == ["lead", "body", "body"]
    assert collect_sorted_rows(attribute_tokens(documents(spark, []), vocabulary)) == []
