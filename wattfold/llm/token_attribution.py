"""Per-field or per-section token counts that sum to the document's total.

Tokens can cross section boundaries, so encoding sections separately counts tokens that the model
never sees. Instead, each text is encoded once, every token is mapped to its character span, and
those spans are joined to the section spans within the task. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_starts,
    weighted_slices,
)
from wattfold.llm.tasks import ColumnBatches, share, with_fields
from wattfold.llm.text import SLICE_BYTES, byte_lengths, flatten_bytes
from wattfold.llm.vocabulary import Vocabulary

ATTRIBUTION_RULES = ("largest_overlap", "first_character", "proportional")
# A paragraph is a line plus its trailing newlines. The first paragraph is the lead.
PARAGRAPH_PATTERN = r"(?P<lead>\A[^\n]*\n*)|(?P<body>[^\n]+\n*)"

_SECTION_ARROW_TYPE = pa.struct(
    [("name", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]
)
_SECTIONS_TYPE = "array<struct<name: string, start: long, stop: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_unassigned double, "
    "sections array<struct<name: string, start: long, stop: long, tokens: double, crossing: long>>"
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_ENCODE_CHARS = 2**19


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = PARAGRAPH_PATTERN,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Add `n_tokens` for the full `text`, `sections` with per-section `tokens`, and `n_unassigned`.

    `sections` is a column of (name, start, stop) structs in code points, or a regex whose matches
    are the sections, named after the matching group. A token not contained in a single section
    counts as `crossing` for every section it overlaps, and is allocated according to `rule`:

    - `largest_overlap`: to the section with most of its characters; ties go to the earlier section
    - `first_character`: to the section containing its first character, if any
    - `proportional`: to each section in proportion to its share of the token's characters

    The remainder is reported as unassigned, so the counts always sum to the total. Sections are
    returned sorted by start and clipped to the text and to the end of the previous section. Null
    bounds default to the text's bounds, and null text or sections are treated as empty. Each row is
    counted individually, regardless of length.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer = share(docs, _Tokenizer(vocabulary))
    pattern = regex.compile(sections) if isinstance(sections, str) else None
    section_cols = [] if pattern else [sections.cast(_SECTIONS_TYPE)]

    def count_tokens(batch: pa.StructArray) -> ColumnBatches:
        for rows in weighted_slices(byte_lengths(batch.field(0)) + 1, SLICE_BYTES):
            texts = batch.field(0)[rows].fill_null("")
            spans = _find_sections(pattern, texts) if pattern else batch.field(1)[rows]
            yield _attribute_batch(tokenizer.value, texts, spans, rule)

    return with_fields(
        docs, F.struct("text", *section_cols), count_tokens, _COUNTS_SCHEMA
    )


def concat_fields(separator: str, **fields: Column) -> tuple[Column, Column]:
    """Return the concatenated model input and each field's section. Nulls are treated as empty."""
    values = [F.coalesce(field.cast("string"), F.lit("")) for field in fields.values()]
    sections = []
    for index, (name, value) in enumerate(zip(fields, values)):
        start = sum(map(F.length, values[:index]), F.lit(index * len(separator)))
        span = start.alias("start"), (start + F.length(value)).alias("stop")
        sections.append(F.struct(F.lit(name).alias("name"), *span))
    return F.concat_ws(separator, *values), F.array(*sections)


class _Tokenizer:
    def __init__(self, vocabulary: Vocabulary):
        self._words = regex.compile(vocabulary.pattern)
        self._for_texts, self._for_one_word = (
            tiktoken.Encoding(
                "own",
                pat_str=pattern,
                mergeable_ranks=vocabulary.ranks,
                special_tokens={},
            )
            for pattern in (vocabulary.pattern, r"(?s).+")
        )
        self._sizes = np.zeros(max(vocabulary.ranks.values()) + 1, np.int64)
        self._sizes[list(vocabulary.ranks.values())] = list(map(len, vocabulary.ranks))

    def token_sizes(self, text: str) -> np.ndarray:
        """Tokenize `text` and return the length of each token in bytes."""
        if len(text) <= _MAX_ENCODE_CHARS:
            ids = self._for_texts.encode_ordinary(text)
        else:
            words = (match[0] for match in self._words.finditer(text))
            ids = (
                token
                for word in words
                for token in self._for_one_word.encode_ordinary(word)
            )
        return self._sizes[np.fromiter(ids, np.int64)]


def _find_sections(pattern: "regex.Pattern", texts: pa.Array) -> pa.ListArray:
    sections = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts.to_pylist()
    ]
    return pa.array(sections, pa.list_(_SECTION_ARROW_TYPE))


def _attribute_batch(
    tokenizer: _Tokenizer, texts: pa.Array, sections: pa.ListArray, rule: str
) -> tuple:
    """Compute token counts for a batch, using character offsets into the concatenated texts."""
    token_sizes = [tokenizer.token_sizes(text) for text in texts.to_pylist()]
    data, byte_offsets = flatten_bytes(texts)
    byte_to_char = lengths_to_offsets(data & 0xC0 != 0x80)
    # A token containing only part of a multi-byte character still covers that character.
    token_offsets = lengths_to_offsets(np.concatenate(token_sizes))
    token_starts = byte_to_char[token_offsets[:-1] + 1] - 1
    token_stops = byte_to_char[token_offsets[1:]]

    sections_per_text = pc.list_value_length(sections).fill_null(0).to_numpy()
    row, _ = expand_ranges(0, sections_per_text)
    text_start = byte_to_char[byte_offsets][row]
    text_length = np.diff(byte_to_char[byte_offsets])[row]
    names, starts, stops = sections.flatten().flatten()
    starts = text_start + np.clip(starts.fill_null(0).to_numpy(), 0, text_length)
    stops = text_start + np.clip(stops.fill_null(2**62).to_numpy(), 0, text_length)
    order = np.lexsort((stops, starts, row))
    stops = np.maximum.accumulate(np.maximum(starts, stops)[order])
    starts = np.maximum(starts[order], np.append(0, stops)[:-1])

    tokens, crossing = _allocate_tokens(token_starts, token_stops, starts, stops, rule)
    fields = {
        "name": names.take(order),
        "start": starts - text_start,
        "stop": stops - text_start,
    }
    section_stats = pa.record_batch(
        fields | {"tokens": tokens, "crossing": crossing}
    ).to_struct_array()
    totals = np.array([len(sizes) for sizes in token_sizes])
    return (
        totals,
        np.maximum(totals - np.bincount(row, tokens, len(texts)), 0).round(9),
        pa.ListArray.from_arrays(
            lengths_to_offsets(sections_per_text).astype(np.int32), section_stats
        ),
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_stops: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count allocated and crossing tokens per section using an interval join of the sorted spans."""
    first = np.searchsorted(token_stops, starts, "right")
    last = np.where(starts < stops, np.searchsorted(token_starts, stops), first)
    first_inside = np.clip(np.searchsorted(token_starts, starts), first, last)
    last_inside = np.clip(
        np.searchsorted(token_stops, stops, "right"), first_inside, last
    )

    # Fully contained tokens only need a count. Build (section, token) pairs for boundary tokens.
    range_starts = np.column_stack([first, last_inside]).ravel()
    boundary, token = expand_ranges(
        range_starts, np.column_stack([first_inside, last]).ravel() - range_starts
    )
    section = boundary // 2
    token_start = token_starts[token]
    token_stop = token_stops[token]
    overlap = np.minimum(token_stop, stops[section]) - np.maximum(
        token_start, starts[section]
    )
    if rule == "proportional":
        weights = overlap / (token_stop - token_start)
    elif rule == "first_character":
        weights = (token_start >= starts[section]).astype(float)
    else:
        ranking = np.lexsort((section, -overlap, token))
        weights = np.zeros(len(token))
        weights[ranking[run_starts(token[ranking])]] = 1
    allocated = np.bincount(section, weights, len(starts)).astype(float)
    return last_inside - first_inside + allocated, np.bincount(
        section, minlength=len(starts)
    )
