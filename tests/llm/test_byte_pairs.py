import struct

import pytest

from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows
from wattfold.llm.byte_pairs import decode, encode, round_trip
from wattfold.llm.vocabulary import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x85\xa0   　'.-a1é日🙂²",
    " ",
    " ",
    "'s",
    "'ll",
    "ab",
]


def test_token_ids_match_tiktoken_and_round_trip(spark, rng, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "x  ",
        "<|endoftext|>",
        "twice",
        "twice",
        random_text(rng, 80_000, "de"),
    ]
    texts += [
        " " + "a" * 20_001,
        "-" * 3_001 + "=",
        "".join(rng.choices("abet", k=700)),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(3_000)
    ]
    texts += [token.decode(errors="ignore") for token in vocabulary.ranks]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    result_df = decode(encode(docs, vocabulary), vocabulary)
    expected = [
        (i, library.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded", "added")
        == expected
    )


def test_round_trip_packs_little_endian_ids(spark, vocabulary):
    result_df = round_trip(
        documents(spark, [(1, "Hello world"), (None, None)]), vocabulary
    )
    expected = [(b"", b""), (struct.pack("<2I", 15496, 995), b"Hello world")]
    assert collect_sorted_rows(result_df, "packed_ids", "decoded") == expected


def test_decode_handles_edge_case_token_lists(spark, vocabulary):
    token_lists = [None, [], [15496, None], [15496, 99_999], [-1], [127]]
    decoded_df = decode(
        make_df(spark, "i int, token_ids array<int>", enumerate(token_lists)),
        vocabulary,
    )
    assert collect_sorted_rows(decoded_df, "i", "decoded") == list(
        enumerate([b"", b"", None, None, None, b"\xc3"])
    )


def test_empty_table(spark, vocabulary):
    assert collect_sorted_rows(round_trip(documents(spark, []), vocabulary)) == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
