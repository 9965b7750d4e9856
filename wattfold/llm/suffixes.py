"""Suffix arrays, longest previous factors and content-defined anchors on bounded byte arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattfold.llm.arrays import expand_ranges, lengths_to_offsets, run_starts

MAX_SEGMENT_WINDOWS = 256
_SCAN_WINDOWS = 2**16
# Odd base of the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes; return the order and LCP array.

    `lcp[i]` is the length of the longest common prefix of sorted suffixes i and i - 1, capped at
    `depth`.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    return order, np.append(
        0, np.where(differs[np.arange(len(first_diff)), first_diff], first_diff, depth)
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and index of each suffix's longest match at an earlier position.

    Inputs and results are in suffix order. The best earlier match is always the previous or the
    next entry with a smaller position (Crochemore and Ilie, 2008). Lengths below `floor` are
    returned as 0.
    """
    prev_idx, prev_lcp = _previous_smaller(positions, lcp, floor)
    next_idx, next_lcp = _previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), floor
    )
    next_idx = len(positions) - 1 - next_idx[::-1]
    next_lcp = next_lcp[::-1]
    longest = np.maximum(prev_lcp, next_lcp)
    return np.where(longest >= floor, longest, 0), np.where(
        prev_lcp >= next_lcp, prev_idx, next_idx
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping to find the previous entry with a smaller position and the LCP with it."""
    nearest = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (min_lcp[active] >= floor)
            & (positions[nearest[active]] >= positions[active])
        ]
        prev_idx = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[prev_idx]),
            nearest[prev_idx],
        )
    return nearest, min_lcp


class Segments(NamedTuple):
    """Runs of `windows` consecutive windows sharing an anchor, from byte `start` of text `row`.

    `hits` counts the anchor's occurrences within the run. It exceeds one only in periodic text.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield segments covering each `window`-byte window of the texts at `offsets` exactly once.

    A window's anchor is the minimum hash of its `anchor_length`-byte substrings (a minimizer).
    It depends only on the window's bytes, so identical windows have the same anchor.
    """
    num_powers = min(_SCAN_WINDOWS + window, len(data))
    powers, inverses = (
        np.cumprod(np.full(num_powers, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    for chunk_start in range(0, len(data) - window + 1, _SCAN_WINDOWS):
        chunk = data[chunk_start : chunk_start + _SCAN_WINDOWS + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverses[: len(hashes)] * np.uint64(_HASH_BASE)
        anchor_positions = _sliding_argmin(hashes, window - anchor_length + 1)
        anchors = hashes.view(np.int64)[anchor_positions]

        # Split runs at each anchor change, after a text's last window and at the start of a text.
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(chunk) + 1]
                    )
                )
            ]
            - chunk_start
        )
        bounds = np.concatenate(
            [
                run_starts(anchors),
                local_offsets,
                local_offsets - window + 1,
                [len(anchors)],
            ]
        )
        bounds = np.unique(np.clip(bounds, 0, len(anchors)))
        run, step = expand_ranges(0, -(-np.diff(bounds) // MAX_SEGMENT_WINDOWS))
        start = bounds[run] + step * MAX_SEGMENT_WINDOWS
        stop = np.minimum(start + MAX_SEGMENT_WINDOWS, bounds[run + 1])
        row = np.searchsorted(offsets, chunk_start + start, "right") - 1
        within_text = chunk_start + start + window <= offsets[row + 1]
        start = start[within_text]
        stop = stop[within_text]
        row = row[within_text]
        position_changes = lengths_to_offsets(
            anchor_positions[1:] != anchor_positions[:-1]
        )
        hits = 1 + position_changes[stop - 1] - position_changes[start]
        yield Segments(
            row, chunk_start + start - offsets[row], stop - start, anchors[start], hits
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 40 bits."""
    index_mask = np.uint64(2**24 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)
