"""Shingle sets, min-max hash signatures (Ji et al., 2013) and exact Jaccard comparisons for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmart.llm.batches import (
    count_distinct,
    extend_hash,
    offsets_to_parent_indices,
    reduce_lists,
    hash_shingles,
    split_words,
)

# Number of shared shingles processed at a time when computing intersection sizes.
_CHUNK_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Sorted lists of distinct 64-bit shingle hashes, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def part(self, start: int, end: int) -> ShingleSets:
        """Return the sets from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build the set of hashed word shingles for each text, lowercasing only A-Z."""
    words = split_words(pc.ascii_lower(texts))
    values, _, offsets = count_distinct(
        *hash_shingles(words.hashes(), words.offsets, shingle_size)
    )
    return ShingleSets(values, offsets)


def compute_signatures(sets: ShingleSets, length: int, seed: int = 0) -> np.ndarray:
    """Compute each set's signature: its minima under ``length / 2`` random permutations, followed by its maxima.

    Two sets have the same minimum (or maximum) with probability equal to their Jaccard similarity. This gives an
    unbiased estimate with half the hashing of MinHash, and slightly lower variance because one element cannot be
    both extremes.
    """
    n_permutations = -(-length // 2)
    multipliers, shifts = np.random.default_rng(seed).integers(
        0, 2**32, (2, n_permutations), np.uint32
    )
    hashes = (sets.values >> np.uint64(32)).astype(np.uint32)
    extremes = np.empty((2, n_permutations, len(sets.offsets) - 1), np.uint32)
    for i, (multiplier, shift) in enumerate(zip(multipliers | 1, shifts)):
        permuted = hashes * multiplier + shift
        extremes[0, i] = reduce_lists(np.minimum, permuted, sets.offsets)
        extremes[1, i] = reduce_lists(np.maximum, permuted, sets.offsets)
    return np.concatenate(extremes)[:length].T


def compute_band_keys(sets: ShingleSets, n_bands: int, band_size: int) -> np.ndarray:
    """Compute a 64-bit LSH bucket key for each band of each set's signature."""
    banded = compute_signatures(sets, n_bands * band_size).reshape(
        -1, n_bands, band_size
    )
    keys = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(banded), 1))
    for row in range(band_size):
        keys = extend_hash(keys, banded[:, :, row])
    return keys.view(np.int64)


def meets_jaccard_threshold(
    left: ShingleSets, right: ShingleSets, threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) pairs with Jaccard similarity at or above the threshold."""
    size_sums = np.diff(left.offsets)[:, None] + np.diff(right.offsets)
    shared_shingles = np.intersect1d(_union(left), _union(right), assume_unique=True)
    overlaps = np.zeros(size_sums.shape, np.int64)
    for start in range(0, len(shared_shingles), _CHUNK_COLUMNS):
        shingles = shared_shingles[start : start + _CHUNK_COLUMNS]
        overlaps += (
            _incidence_matrix(left, shingles) @ _incidence_matrix(right, shingles).T
        ).astype(np.int64)
    return 100 * overlaps >= threshold_percent * (size_sums - overlaps)


def _union(sets: ShingleSets) -> np.ndarray:
    return (
        sets.values
        if len(sets.offsets) == 2
        else count_distinct(sets.values, sets.offsets[[0, -1]])[0]
    )


def _incidence_matrix(sets: ShingleSets, shingles: np.ndarray) -> np.ndarray:
    candidate_indices = np.flatnonzero(
        (sets.values >= shingles[0]) & (sets.values <= shingles[-1])
    )
    column_indices = np.searchsorted(shingles, sets.values[candidate_indices])
    is_match = shingles[column_indices] == sets.values[candidate_indices]
    matrix = np.zeros((len(sets.offsets) - 1, len(shingles)), np.float32)
    matrix[
        offsets_to_parent_indices(sets.offsets)[candidate_indices[is_match]],
        column_indices[is_match],
    ] = 1
    return matrix
