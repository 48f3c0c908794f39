"""Arrow and NumPy helpers for work inside tasks.

Lists are kept flat: one array of values, and ``offsets`` in which list ``i`` runs from entry ``i`` to ``i + 1``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are some tens of times the size of the text that they describe.
SLICE_BYTES = 512 * 1024


class TokenizedTexts(NamedTuple):
    """The words of several texts, as flat lists of positions in a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in the order of ``codes``."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Splits at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    words = pieces.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pieces.value_lengths().to_numpy())
    ]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of a column, or one longer value."""
    for batch in batches:
        yield from _cut(batch, column, size, np.arange(len(batch)))


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `slices` for rows that are sorted by a numeric key, but never parts the rows of one key."""
    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        starts = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))
        yield from _cut(batch.slice(0, starts[-1]), column, size, starts[:-1])
        last_group = batch.slice(starts[-1])
    if last_group is not None:
        yield last_group


def _cut(
    batch: pa.RecordBatch, column: str, size: int, allowed: np.ndarray
) -> Iterator[pa.RecordBatch]:
    before = lengths_to_offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())
    starts = allowed[mark_run_starts(before[allowed] // size)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts or binary values as flat lists of bytes. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists of these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduces each list along the first axis. An empty list gives 0."""
    filled = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][filled], axis=0)
    result = np.zeros((len(filled), *values.shape[1:]), reduced.dtype)
    result[filled] = reduced
    return result


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks the first value of every run of equal ones."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def count_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each list's distinct values in order, how often each occurs in it, and the offsets of both."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = mark_run_starts(values)
    is_first[offsets[offsets < len(values)]] = True
    firsts = np.flatnonzero(is_first)
    return (
        values[firsts],
        np.diff(firsts, append=len(values)),
        np.searchsorted(firsts, offsets),
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences that have grown by one value each."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += values
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` hashed words, as flat lists. A shorter list is one run, an empty one none."""
    lengths = np.diff(offsets)
    padded_starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_starts[-1] + width, np.uint64)
    padded[concat_ranges(padded_starts[:-1], lengths)] = words
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = extend_hash(hashes, padded[step : step - width])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return hashes[concat_ranges(padded_starts[:-1], counts)], lengths_to_offsets(counts)
