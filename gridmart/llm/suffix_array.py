"""Executor-side routines for repeat detection: splitting texts into segments and scanning their suffix arrays.

A *window* is a substring of exactly the minimum length. Its *anchor* (minimizer) is the smallest hash among its
substrings of a given shorter length, so identical windows have the same anchor regardless of position. A *segment* is
a span of text whose windows share an anchor. Adjacent segments overlap, and each window belongs to exactly one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridmart.llm.batches import (
    mark_run_starts,
    extend_hash,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Maximum windows per segment. Only periodic text keeps the same anchor for this long.
_SEGMENT_WINDOWS = 256
# Windows per chunk, sized so that their hashes fit in the CPU cache.
_CHUNK_WINDOWS = 32_768
# Sentinel for the preceding byte when it differs between suffixes, or at the start of a segment.
_LEFT_DIVERSE = -1


class Segments(NamedTuple):
    """Segment positions and anchors, and whether each anchor occurs more than once within its segment."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class Occurrences(NamedTuple):
    """Positions of repeat occurrences, each with its group ID and that group's occurrence count."""

    start: np.ndarray
    length: np.ndarray
    group: np.ndarray
    count: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield the segments of flattened byte strings in chunks. A text's segments do not depend on adjacent texts."""
    hashes_per_window = min_length - anchor_length + 1
    range_starts, range_sizes = _split_ranges(
        offsets[:-1], np.diff(offsets) - min_length + 1, _CHUNK_WINDOWS
    )
    for low, high in pairwise(
        [
            *np.flatnonzero(mark_run_starts(range_starts // _CHUNK_WINDOWS)),
            len(range_starts),
        ]
    ):
        base = range_starts[low]
        local_starts = range_starts[low:high] - range_starts[low]
        local_ends = local_starts + range_sizes[low:high]
        hashes = _hash_windows(
            data[base : base + local_ends[-1] + min_length - 1], anchor_length
        )
        anchors = _reduce_sliding_windows(np.minimum, hashes, 1, hashes_per_window)

        is_start = mark_run_starts(anchors)
        is_start[local_starts] = True
        starts = np.flatnonzero(is_start)
        ends = np.minimum(
            np.append(starts[1:], len(anchors)),
            local_ends[np.searchsorted(local_starts, starts, "right") - 1],
        )
        starts, n_windows = _split_ranges(starts, ends - starts, _SEGMENT_WINDOWS)

        last_window = starts + n_windows - 1
        anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
        n_before_last = np.searchsorted(
            anchor_positions, last_window
        ) - np.searchsorted(anchor_positions, starts)
        n_in_last = np.count_nonzero(
            sliding_window_view(hashes, hashes_per_window)[last_window]
            == anchors[last_window, None],
            axis=1,
        )
        yield Segments(
            base + starts,
            n_windows + min_length - 1,
            anchors[starts],
            n_before_last + n_in_last > 1,
        )


def find_occurrences(
    data: np.ndarray,
    offsets: np.ndarray,
    copies: np.ndarray,
    min_length: int,
    nested: bool,
) -> Occurrences:
    """Return the occurrences of maximal repeats, sorted by position. ``copies`` gives each segment's multiplicity.

    Occurrences contained in another occurrence are omitted unless ``nested`` is true.
    """
    starts = _find_candidate_starts(data, offsets, copies, min_length)
    # Add duplicated segments twice so that they match themselves. The second entry is neither counted nor reported.
    weights = copies[np.searchsorted(offsets, starts, "right") - 1]
    starts = np.append(starts, starts[weights > 1])
    weights = np.append(weights, 0 * weights[weights > 1])
    order, lcp = _sort_suffixes(
        data, starts, offsets[np.searchsorted(offsets, starts, "right")] - starts
    )
    starts, weights = starts[order], weights[order]

    lcp[lcp < min_length] = 0
    intervals = list(
        iter_maximal_intervals(
            lcp.tolist(), _preceding_bytes(data, offsets)[starts].tolist()
        )
    )
    length, first, end = np.array(intervals, np.int64).reshape(-1, 3).T
    if nested:
        group_idx = offsets_to_parent_indices(lengths_to_offsets(end - first))
        suffix_idx = concat_ranges(first, end - first)
    else:
        deepest_interval = np.full(len(starts), -1)
        for i in reversed(range(len(intervals))):
            deepest_interval[intervals[i][1] : intervals[i][2]] = i
        group_idx = deepest_interval[deepest_interval >= 0]
        suffix_idx = np.flatnonzero(deepest_interval >= 0)

    selected = np.flatnonzero(weights[suffix_idx])
    selected = selected[np.argsort(starts[suffix_idx[selected]], kind="stable")]
    if not nested:
        selected = selected[
            mark_run_starts(
                np.maximum.accumulate(
                    starts[suffix_idx[selected]] + length[group_idx[selected]]
                )
            )
        ]
    group_idx = group_idx[selected]
    cum_weights = lengths_to_offsets(weights)
    return Occurrences(
        starts[suffix_idx[selected]],
        length[group_idx],
        group_idx,
        (cum_weights[end] - cum_weights[first])[group_idx],
    )


def iter_maximal_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the longest common prefix (LCP) interval tree bottom-up with a stack (Abouelhoda et al., 2004).

    ``lcp[i]`` is the LCP length of suffixes ``i`` and ``i + 1``, and ``prev_bytes[i]`` is the byte preceding suffix
    ``i``. Every interval's prefix is right-maximal. An interval is yielded as ``(length, first, end)`` if it is also
    left-maximal, meaning that its suffixes are not all preceded by the same byte.
    """
    stack = [[0, 0, _LEFT_DIVERSE]]
    for suffix_idx, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        first = suffix_idx
        while stack[-1][0] > depth:
            length, first, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = _LEFT_DIVERSE
            if prev_byte == _LEFT_DIVERSE:
                yield length, first, suffix_idx + 1
        if stack[-1][0] < depth:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = _LEFT_DIVERSE


def _find_candidate_starts(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, min_length: int
) -> np.ndarray:
    """Bucket suffixes by the hash of their first window and return the starts in repeated, left-diverse buckets."""
    n_windows = np.diff(offsets) - min_length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    hashes = _hash_windows(data, min_length)[starts]
    order = np.argsort(hashes)
    starts = starts[order]
    bucket_starts = np.flatnonzero(mark_run_starts(hashes[order]))
    prev_bytes = _preceding_bytes(data, offsets)[starts]
    min_prev = np.minimum.reduceat(prev_bytes, bucket_starts)
    max_prev = np.maximum.reduceat(prev_bytes, bucket_starts)
    is_repeated = (
        np.add.reduceat(np.repeat(copies, n_windows)[order], bucket_starts) > 1
    )
    is_candidate = is_repeated & ((min_prev < max_prev) | (min_prev == _LEFT_DIVERSE))
    return starts[np.repeat(is_candidate, np.diff(bucket_starts, append=len(starts)))]


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of the suffixes and the LCP length of each suffix with the next."""
    width = int(lengths.max(initial=0)) + 1
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    suffixes *= np.arange(width) < lengths[:, None]
    order = np.argsort(lengths)
    order = order[np.argsort(suffixes[order].view(f"S{width}").ravel(), kind="stable")]
    suffixes = suffixes[order]
    lengths = lengths[order]
    is_mismatch = suffixes[:-1] != suffixes[1:]
    is_mismatch[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])
    )
    return order, lcp


def _preceding_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prev_bytes = np.roll(data, 1).astype(np.int16)
    prev_bytes[offsets[:-1]] = _LEFT_DIVERSE
    return prev_bytes


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    span = 8 if width >= 8 else 1
    values = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
        np.uint64
    )
    return _reduce_sliding_windows(extend_hash, values, span, width)


def _reduce_sliding_windows(
    combine: Callable, values: np.ndarray, span: int, width: int
) -> np.ndarray:
    """Combine aggregates over windows of size ``span`` into aggregates of size ``width`` by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _split_ranges(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_size``. Ranges with a non-positive size are dropped."""
    n_parts = np.maximum(-(-sizes // max_size), 0)
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_size
    return np.repeat(starts, n_parts) + part_offsets, np.minimum(
        np.repeat(sizes, n_parts) - part_offsets, max_size
    )
