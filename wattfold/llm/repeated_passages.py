"""Substring deduplication with suffix arrays and longest-previous-factor (LPF) arrays.

The corpus is ordered by document id and byte offset. A position's LPF is the length of its longest
match with an earlier position. If it reaches the minimum length, the window starting there is a
duplicate of an earlier one.

A single suffix array over the whole corpus would shuffle many bytes per byte of text, so it is built
in independent partitions. Identical windows share a content-defined anchor (see `suffixes`), so:

1. Only anchors are shuffled at first. A window with a unique anchor cannot be a duplicate.
2. The segments around the remaining anchors are fetched and grouped by anchor. Each task sorts the
   suffixes of complete groups and derives their LPF from the previous and next smaller positions.
3. In oversized groups, identical segments are deduplicated to their first occurrence, and the
   remaining segments are regrouped by progressively longer anchors, up to the full window.

Hashes are only used to partition the windows. Every match is verified by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattfold.llm.arrays import expand_ranges, run_starts, weighted_slices
from wattfold.llm.suffixes import (
    iter_anchored_segments,
    longest_previous_factors,
    suffix_array,
)
from wattfold.llm.tasks import (
    ColumnBatches,
    join_annotations,
    map_batches,
    map_groups,
    materialize,
    unpack_row,
    with_fields,
)
from wattfold.llm.text import byte_lengths, flatten_bytes
from wattfold.operators.frames import lookup_join, union_by_name
from wattfold.operators.membership import bloom_prefilter

MAX_GROUP_SEGMENTS = 512
_SEGMENTS_PER_ARRAY = 256
_KEY_SCHEMA = "key struct<id: long, digest: long>"
_SEGMENT_SCHEMA = f"{_KEY_SCHEMA}, start int, windows int, anchor long"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    whole_characters: bool = True,
    max_group: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Add `removed_spans` (merged ranges of removed UTF-8 bytes) and `kept_bytes` (the remainder).

    A byte is removed if it is part of a `min_length`-byte substring that also occurs earlier, in the
    same document or in one with a smaller `doc_id`. If `keep_first` is false, the first occurrence
    is removed too. Matches may overlap, never cross documents, and are computed on the original input.
    With `whole_characters`, spans are trimmed to character boundaries to keep the output valid UTF-8.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with identical id and text tie: all keep their text with `keep_first`,
    and all lose it otherwise. `max_group` only affects the execution plan.
    """
    if not 1 <= min_length <= 2**12:
        raise ValueError("min_length must be from 1 to 4096")
    repeats = _find_repeats(
        docs.select(_document_key().alias("key"), "text"), min_length, max_group
    )
    to_remove = repeats.filter("is_later") if keep_first else repeats
    doc_spans = to_remove.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    annotated = join_annotations(docs, _document_key(), materialize(doc_spans))

    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    inputs = F.struct(
        F.when(F.col("spans").isNotNull(), text_bytes).alias("bytes"), "spans"
    )
    cleaned = with_fields(
        annotated,
        inputs,
        partial(_remove_spans, whole_characters),
        f"removed {_SPANS_TYPE}, rest binary",
    )
    return unpack_row(
        cleaned,
        removed_spans=F.col("removed"),
        kept_bytes=F.coalesce("rest", text_bytes),
    )


def _document_key() -> Column:
    """Build the key that identifies a document and defines its sort order in the corpus."""
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(sort_id.alias("id"), F.xxhash64("text").alias("digest"))


def _find_repeats(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the byte ranges of repeated windows as (key, start, stop, is_later)."""
    docs = texts.filter(F.octet_length("text") >= window)
    lengths = sorted({max(1, window // 3), window - window // 12, window})
    located = map_batches(
        docs,
        partial(_locate_segments, window, lengths[0]),
        f"{_SEGMENT_SCHEMA}, hits int",
    )
    shared = _filter_shared_anchors(materialize(located), max_group)
    candidates = F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
        "wanted"
    )
    candidates = materialize(shared.groupBy("key").agg(candidates))
    candidate_docs = lookup_join(
        bloom_prefilter(docs, candidates, ["key"]), candidates, ["key"]
    )
    schema = f"{_SEGMENT_SCHEMA}, crowded boolean, bytes binary"
    segments = materialize(
        map_batches(candidate_docs, partial(_fetch_segment_bytes, window), schema)
    )

    sortable, duplicate_spans = [], []
    for next_length in [*lengths[1:], None]:
        sortable.append(segments.filter("NOT crowded").drop("crowded"))
        oversized = segments.filter("crowded")
        if oversized.isEmpty():
            break
        deduped, duplicates = _deduplicate_segments(oversized, window)
        # Spark only applies skew join optimization in a stage that reads no other shuffle.
        duplicate_spans.append(materialize(duplicates))
        if next_length is None:
            sortable.append(deduped)
        else:
            schema = f"{_SEGMENT_SCHEMA}, hits int, bytes binary"
            resplit = materialize(
                map_batches(
                    deduped, partial(_resplit_segments, window, next_length), schema
                )
            )
            segments = materialize(_filter_shared_anchors(resplit, max_group))

    matches = map_groups(
        union_by_name(*sortable),
        ["anchor"],
        partial(_find_repeated_windows, window),
        f"{_KEY_SCHEMA}, start int, stop int, is_later boolean",
        _SEGMENTS_PER_ARRAY,
    )
    return union_by_name(matches, *duplicate_spans)


def _filter_shared_anchors(stretches: DataFrame, max_group: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once, flagging oversized groups as `crowded`."""
    anchors = (
        stretches.groupBy("anchor").agg(F.sum("hits").alias("hits")).filter("hits > 1")
    )
    anchors = anchors.select("anchor", (F.col("hits") > max_group).alias("crowded"))
    return lookup_join(stretches.drop("hits"), anchors, ["anchor"])


def _deduplicate_segments(
    stretches: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment and the spans of all repeated segments."""
    position = F.struct("key", "start")
    distinct = stretches.groupBy("anchor", "windows", "bytes")
    distinct = materialize(
        distinct.agg(F.min(position).alias("first"), F.count("*").alias("copies"))
    )
    repeated = distinct.filter("copies > 1").select("bytes", "first")
    duplicates = lookup_join(stretches, repeated, ["bytes"]).select(
        "key",
        "start",
        (F.col("start") + F.col("windows") + (window - 1)).alias("stop"),
        (position > F.col("first")).alias("is_later"),
    )
    return (
        distinct.select("first.key", "first.start", "windows", "anchor", "bytes"),
        duplicates,
    )


def _locate_segments(
    window: int, anchor_length: int, batch: pa.RecordBatch
) -> ColumnBatches:
    for rows, *fields in iter_anchored_segments(
        *flatten_bytes(batch["text"]), window, anchor_length
    ):
        yield batch["key"].take(rows), *fields


def _fetch_segment_bytes(window: int, batch: pa.RecordBatch) -> ColumnBatches:
    data, offsets = flatten_bytes(batch["text"])
    parent_rows, _ = expand_ranges(0, pc.list_value_length(batch["wanted"]).to_numpy())
    candidates = batch["wanted"].flatten()
    for chunk_start in range(0, len(candidates), 2**13):
        rows = parent_rows[chunk_start : chunk_start + 2**13]
        start, windows, anchor, is_oversized = candidates[
            chunk_start : chunk_start + len(rows)
        ].flatten()
        lengths = windows.to_numpy() + window - 1
        content = _substrings(data, offsets[rows] + start.to_numpy(), lengths)
        yield batch["key"].take(rows), start, windows, anchor, is_oversized, content


def _resplit_segments(
    window: int, anchor_length: int, batch: pa.RecordBatch
) -> ColumnBatches:
    data, offsets = flatten_bytes(batch["bytes"])
    base_offsets = batch["start"].to_numpy()
    for rows, start, windows, *fields in iter_anchored_segments(
        data, offsets, window, anchor_length
    ):
        content = _substrings(data, offsets[rows] + start, windows + window - 1)
        yield batch["key"].take(rows), base_offsets[
            rows
        ] + start, windows, *fields, content


def _substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return [data[start:stop].tobytes() for start, stop in bounds]


def _find_repeated_windows(window: int, stretches: pa.RecordBatch) -> ColumnBatches:
    """Yield runs of repeated windows from a batch of segments containing complete anchor groups."""
    data, offsets = flatten_bytes(stretches["bytes"])
    segment_ids, buffer_offsets = expand_ranges(
        offsets[:-1], stretches["windows"].to_numpy()
    )
    text_offsets = (
        buffer_offsets + (stretches["start"].to_numpy() - offsets[:-1])[segment_ids]
    )
    keys = np.column_stack([field.to_numpy() for field in stretches["key"].flatten()])
    doc_ranks = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    positions = doc_ranks[segment_ids] << 32 | text_offsets

    order, lcp = suffix_array(data, buffer_offsets, window)
    lpf, _ = longest_previous_factors(positions[order], lcp, floor=window)
    is_later, is_repeated = np.empty((2, len(order)), bool)
    is_later[order] = lpf >= window
    is_repeated[order] = np.maximum(lcp, np.append(lcp[1:], 0)) >= window

    first = run_starts(segment_ids, is_later, is_repeated)
    last = np.append(first[1:], len(segment_ids)) - 1
    first, last = first[is_repeated[first]], last[is_repeated[first]]
    doc_keys = stretches["key"].take(segment_ids[first])
    yield doc_keys, text_offsets[first], text_offsets[last] + window, is_later[first]


def _remove_spans(whole_characters: bool, batch: pa.StructArray) -> ColumnBatches:
    texts, spans = batch.flatten()
    starts, stops = (field.to_numpy() for field in spans.values.flatten())
    span_offsets = spans.offsets.to_numpy()
    for rows in weighted_slices(byte_lengths(texts) + 1, 2**21):
        removed_spans, kept_bytes = [], []
        for row, text in enumerate(texts[rows].to_pylist(), rows.start):
            span_slice = slice(span_offsets[row], span_offsets[row + 1])
            runs = [] if text is None else _merge(starts[span_slice], stops[span_slice])
            if whole_characters:
                runs = [
                    run
                    for start, stop in runs
                    if (run := _trim_to_char_boundaries(text, start, stop))
                ]
            bounds = [0, *(bound for run in runs for bound in run), None]
            removed_spans.append(runs)
            kept_bytes.append(
                text and b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        yield removed_spans, kept_bytes


def _merge(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    gap = starts[1:] > stops[:-1]
    return list(
        zip(starts[np.append(True, gap)].tolist(), stops[np.append(gap, True)].tolist())
    )


def _trim_to_char_boundaries(
    text: bytes, start: int, stop: int
) -> tuple[int, int] | None:
    """Trim a byte range to UTF-8 character boundaries, or return None if no full character fits."""
    while start < stop and text[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop -= 1
    return (start, stop) if start < stop else None
