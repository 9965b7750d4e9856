import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from wattfold.llm.repeated_passages import remove_repeats
from wattfold.llm.suffixes import longest_previous_factors, suffix_array


def brute_force_remove_repeats(
    rows: list[tuple], min_length: int, keep_first: bool
) -> list[tuple]:
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    counts = Counter(
        t[i : i + min_length] for _, t in texts for i in range(len(t) - min_length + 1)
    )
    seen, results = set(), []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            window = text[start : start + min_length]
            if window in seen or (not keep_first and counts[window] > 1):
                mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (doc_id, bytes(b for b, masked in zip(text, mask) if not masked), spans)
        )
    return results


def collect_removal_results(docs_df, **options) -> list[tuple]:
    return collect_sorted_rows(
        remove_repeats(docs_df, **options), "doc_id", "kept_bytes", "removed_spans"
    )


@pytest.mark.parametrize(
    ("keep_first", "max_group"), [(True, 512), (False, 512), (True, 4), (False, 4)]
)
def test_matches_brute_force(spark, rng, keep_first, max_group):
    passage = random_text(rng, 60, "fr")
    base_text = random_text(rng, 300, "de")
    digits = str(7**500)
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 40))} {passage} {random_text(rng, rng.randint(0, 40))}"
            for _ in range(30)
        ),
        *(replace_random_words(rng, base_text, rng.randint(0, 5)) for _ in range(20)),
        *(
            f"a{digits[:199]}a",
            f"b{digits[:199]}b",
            f"c{digits[200:400]}c",
            digits[200:400],
        ),
        *("x" * 201, "y" * 200, "z" * 5000, "ab " * 400, "é" * 150, None, "", "short"),
        f"{random_text(rng, 20_000)} {passage} {random_text(rng, 5_000)}",
    ]
    # The same bytes appear once within a document and once split across two adjacent documents.
    split_passage = random_text(rng, 50)[:300]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [
        (200, split_passage[:150]),
        (201, split_passage[150:]),
        (202, split_passage),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = collect_removal_results(
        docs_df, keep_first=keep_first, whole_characters=False, max_group=max_group
    )
    assert actual == brute_force_remove_repeats(rows, 200, keep_first)


def test_short_windows_over_small_alphabet(spark, rng):
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(80)]
    actual = collect_removal_results(
        documents(spark, rows), min_length=13, max_group=20
    )
    assert actual == brute_force_remove_repeats(rows, 13, keep_first=True)


def test_respects_utf8_boundaries_and_keeps_text_for_tied_ids(spark, rng):
    passage = random_text(rng, 50)
    duplicate = random_text(rng, 50)
    rows = [
        (1, f"é{passage}è"),
        (2, f"ĩ{passage}ê"),
        (3, duplicate),
        (3, duplicate),
        (None, duplicate),
    ]
    keep_first_results = [
        (doc_id, text.decode())
        for doc_id, text, _ in collect_removal_results(documents(spark, rows))
    ]
    assert keep_first_results == [
        (None, ""),
        rows[0],
        (2, "ĩê"),
        (3, duplicate),
        (3, duplicate),
    ]
    remove_all_results = collect_removal_results(
        documents(spark, rows[2:4]), keep_first=False
    )
    assert [text for _, text, _ in remove_all_results] == [b"", b""]


def test_empty_table(spark):
    assert collect_removal_results(documents(spark, [])) == []


@given(st.text("ab\0", min_size=8, max_size=60), st.integers(1, 8))
@settings(database=None, deadline=None)
def test_longest_previous_factors(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, lcp = suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts[::-1], depth
    )
    positions = starts[::-1][order]
    factors, sources = longest_previous_factors(positions, lcp)
    for start, factor, source in zip(positions, factors, sources):
        matches = (
            os.path.commonprefix([text[start:][:depth], text[i:]]) for i in range(start)
        )
        assert factor == max(map(len, matches), default=0)
        if factor:
            assert positions[source] < start
            assert text[positions[source] :].startswith(text[start : start + factor])
