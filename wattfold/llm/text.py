"""Flatten text batches into arrays of bytes, byte n-grams or words. Nulls are treated as empty."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattfold.llm.arrays import factorize, lengths_to_offsets, weighted_slices

SLICE_BYTES = 2**18
# Bytes are stored as value + 1, reserving zero for padding before the start of the text.
SYMBOL_BITS = 9
MAX_NGRAM_SIZE = 63 // SYMBOL_BITS


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about `chunk_bytes` bytes, without splitting a text."""
    for rows in weighted_slices(byte_lengths(texts) + 1, chunk_bytes):
        yield texts[rows].fill_null("")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each text's start, then the total length."""
    binary = (texts.fill_null("") if texts.null_count else texts).cast(
        pa.large_binary()
    )
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class NgramBatch(NamedTuple):
    """N-grams for a chunk of a batch, one per byte. Text `rows[i]` begins at index `starts[i]`."""

    values: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def byte_ngrams(
    texts: pa.Array, size: int, chunk_bytes: int = SLICE_BYTES
) -> Iterator[NgramBatch]:
    """Yield the `size`-byte n-gram ending at each byte of a text, packed with the last byte lowest.

    Each batch holds at most `chunk_bytes` n-grams, so memory use stays bounded for long texts.
    """
    if not 1 <= size <= MAX_NGRAM_SIZE:
        raise ValueError(f"an n-gram has 1 to {MAX_NGRAM_SIZE} bytes, not {size}")
    data, offsets = flatten_bytes(texts)
    for chunk_start in range(0, len(data), chunk_bytes):
        count = min(chunk_bytes, len(data) - chunk_start)
        overlap = min(chunk_start, size - 1)
        symbols = np.ones(size - 1 + count, np.int64)
        symbols[size - 1 - overlap :] += data[
            chunk_start - overlap : chunk_start + count
        ]
        values = symbols[:count].copy()
        for step in range(1, size):
            values <<= SYMBOL_BITS
            values |= symbols[step : step + count]
        for prefix_len in range(1, size):
            positions = offsets[:-1] + prefix_len - 1 - chunk_start
            values[positions[(positions >= 0) & (positions < count)]] &= (
                1 << SYMBOL_BITS * prefix_len
            ) - 1
        bounds = np.clip(offsets - chunk_start, 0, count)
        rows = np.flatnonzero(np.diff(bounds))
        yield NgramBatch(values, rows, bounds[rows])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = byte_lengths(words) > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def window_codes(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Encode the windows of `size` codes at `starts` as ids shared only by identical windows."""
    window_ids = codes[starts].astype(np.int64)
    base = int(codes.max(initial=0)) + 1
    for step in range(1, size):
        window_ids, _ = factorize(window_ids * base + codes[starts + step])
    return window_ids
