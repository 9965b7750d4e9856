"""Byte-level BPE as recursive SQL, run by an in-process DuckDB in each task.

A word starts as one row per byte. Each iteration joins adjacent tokens to the merge table and
merges the word's leftmost lowest-rank pair, until no mergeable pair remains. Decoding joins ids to
the vocabulary and concatenates the tokens in order. Each distinct word in a batch is encoded once,
and no shuffle is needed.

The ids match tiktoken's for any vocabulary produced by BPE training, that is, one in which every
token ranks after the two tokens it was merged from.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from wattfold.llm.arrays import expand_ranges, weighted_slices
from wattfold.llm.tasks import ColumnBatches, share, with_fields
from wattfold.llm.text import byte_lengths, flatten_bytes, text_slices
from wattfold.llm.vocabulary import Vocabulary

# Each row holds the token spanning bytes `start` to `stop`, plus the next token. A merge drops the
# pair's left row, extends its right row and updates `following` in the preceding row. Rank and
# position are packed into one integer, so a plain min() finds the leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH least AS (
            SELECT word, min(rank_bits + start) AS at_start, min(rank_bits + stop) AS at_stop
            FROM state JOIN merges USING (token, following)
            WHERE NOT done GROUP BY word
        ), best AS (
            SELECT word, (at_start >> 32)::INTEGER AS merged,
                (at_start & 4294967295)::INTEGER AS first, (at_stop & 4294967295)::INTEGER AS second
            FROM least
        )
        SELECT word, if(start = second, first, start), stop, if(start = second, merged, token),
            if(stop = first, merged, following), merged IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND start IS DISTINCT FROM first
    )
)
SELECT start, token FROM state WHERE done
"""

# Merging one pair per iteration would take a million iterations for a line of a million dashes. A
# merge only creates pairs of higher rank, so the next iterations merge the remaining occurrences of
# the same pair from left to right. This query merges them all at once and returns the same tokens.
MERGE_MIN_RANK_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER along AS following,
                row_number() OVER along AS place
            FROM state WHERE NOT done WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT word, start, token, place, rank_bits
            FROM pairs LEFT JOIN merges USING (token, following)
        ), least AS (
            SELECT word, min(rank_bits) AS rank_bits FROM ranked GROUP BY word
        ), runs AS (
            SELECT word, place, (rank_bits >> 32)::INTEGER AS merged,
                place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM ranked JOIN least USING (word, rank_bits)
        ), chosen AS (
            SELECT word, place, merged FROM runs
            QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        )
        SELECT word, start, coalesce(merged, token), least.rank_bits IS NULL
        FROM ranked JOIN least USING (word) LEFT JOIN chosen USING (word, place)
            ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
    )
)
SELECT start, token FROM state WHERE done
"""

CONCATENATE_TOKENS_SQL = """
SELECT text, count(*) AS known, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""

LONG_WORD_BYTES = 256
_ROWS_PER_QUERY = 2**18
# True for every byte that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Spark gives each task one core. Batch sizes are bounded, so DuckDB does not need to spill.
_DUCKDB_SETTINGS = {"threads": 1, "temp_directory": ""}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text` without special tokens.

    A null or empty text gets no ids. Rows are encoded independently, and no other column is read.
    """
    return _with_codec(
        docs,
        "text",
        vocabulary,
        lambda codec, texts: ((ids,) for ids in codec.encode(texts)),
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes decoded from `token_ids`, which may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    return _with_codec(
        encoded,
        "token_ids",
        vocabulary,
        lambda codec, ids: ((decoded,) for decoded in codec.decode(ids)),
        "decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids` and `decoded`.

    The ids are packed as little-endian uint32, the format that data loaders memory-map.
    """

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> ColumnBatches:
        for ids in codec.encode(texts):
            packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            yield packed, pa.concat_arrays(list(codec.decode(ids)))

    return _with_codec(
        docs, "text", vocabulary, encode_and_decode, "packed_ids binary, decoded binary"
    )


@dataclass(frozen=True)
class _Tables:
    """Lookup tables built from a vocabulary for the encode and decode queries."""

    pattern: str
    byte_tokens: np.ndarray
    merges: pa.Table
    vocabulary: pa.Table

    @staticmethod
    def of(vocabulary: Vocabulary) -> "_Tables":
        ranks = vocabulary.ranks
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        ids = np.array(list(ranks.values()), np.int32)
        return _Tables(
            vocabulary.pattern,
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pa.table(
                {
                    "token": left,
                    "following": right,
                    "rank_bits": merged.astype("i8") << 32,
                }
            ),
            pa.table({"token": ids, "hex": [token.hex() for token in ranks]}),
        )


class _Codec:
    """BPE encoder and decoder backed by a single DuckDB connection."""

    def __init__(self, database: duckdb.DuckDBPyConnection, tables: _Tables):
        self._database = database
        self._byte_tokens = tables.byte_tokens
        self._find_words = regex.compile(tables.pattern).findall
        database.from_arrow(tables.merges).create("merges")
        database.from_arrow(tables.vocabulary).create("vocabulary")

    def encode(self, batch: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in sub-batches, preserving input order."""
        chunks, text_offsets = _split_into_chunks(batch)
        chunk_words = [
            pa.array(
                map(self._find_words, unique_chunks.to_pylist()), pa.list_(pa.string())
            )
            for unique_chunks in text_slices(chunks.dictionary)
        ]
        chunk_words = pa.concat_arrays(
            chunk_words or [pa.array([], pa.list_(pa.string()))]
        )
        words = chunk_words.values.dictionary_encode()
        chunk_ids = _concat_lists(
            self._encode_words(words.dictionary), words.indices, chunk_words.offsets
        )
        for rows in weighted_slices(byte_lengths(batch) + 1, 2 * _ROWS_PER_QUERY):
            offsets = text_offsets[rows.start : rows.stop + 1]
            yield _concat_lists(
                chunk_ids,
                chunks.indices[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )

    def decode(self, batch: pa.ListArray) -> Iterator[pa.Array]:
        """Yield the decoded bytes of each id list in sub-batches, preserving input order."""
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        for rows in weighted_slices(lengths, _ROWS_PER_QUERY):
            counts = lengths[rows]
            text_idx, positions = (
                column.astype(np.int32) for column in expand_ranges(0, counts)
            )
            ids = pa.table(
                {"text": text_idx, "place": positions, "token": batch[rows].flatten()}
            )
            decoded = [None if count else b"" for count in counts]
            self._database.register("ids", ids)
            for row, num_matched, content in self._database.execute(
                CONCATENATE_TOKENS_SQL
            ).fetchall():
                if num_matched == counts[row]:
                    decoded[row] = content
            yield pa.array(decoded, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = byte_lengths(words) > LONG_WORD_BYTES
        parts = [pa.array([], pa.list_(pa.int32()))]
        for query, subset in (
            (MERGE_LEFTMOST_PAIR_SQL, words.filter(~is_long)),
            (MERGE_MIN_RANK_PAIRS_SQL, words.filter(is_long)),
        ):
            for rows in weighted_slices(byte_lengths(subset), _ROWS_PER_QUERY):
                parts.append(self._contract(query, subset[rows]))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _contract(self, query: str, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        initial_state = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets)),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("letters", pa.table(initial_state))
        result = self._database.execute(query).fetchnumpy()
        order = np.argsort(result["start"])
        token_offsets = np.searchsorted(result["start"][order], offsets).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(token_offsets, result["token"][order])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that is guaranteed to start a word.

    Returns the dictionary-encoded chunks and the offset of each text's first chunk. The
    pre-tokenization regex is slow, so this lets it run only once per distinct chunk.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.logical_and(
        data[:-1] == ord(" "), _IS_NON_SPACE_LEAD_BYTE[data[1:]], out=is_boundary[:-2]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate them within each group delimited by `offsets`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _with_codec(
    df: DataFrame,
    column: str,
    vocabulary: Vocabulary,
    compute: Callable[[_Codec, pa.Array], ColumnBatches],
    schema: str,
) -> DataFrame:
    tables = share(df, _Tables.of(vocabulary))

    def process_batch(batch: pa.Array) -> ColumnBatches:
        with duckdb.connect(config=_DUCKDB_SETTINGS) as database:
            yield from compute(_Codec(database, tables.value), batch)

    return with_fields(df, column, process_batch, schema)
