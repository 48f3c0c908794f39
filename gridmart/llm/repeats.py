"""Exact substring deduplication: find and remove byte strings repeated in a corpus, using suffix arrays.

A corpus-wide suffix array would require shuffling every suffix. Instead, texts are split into segments such that all
occurrences of a minimum-length string fall in segments with the same anchor (see `suffix_array`):

1. Only the anchors are shuffled and counted, about one per 70 bytes. Most are unique, so their segments are skipped.
2. The remaining segments are partitioned by anchor. Each task builds suffix and longest common prefix (LCP) arrays,
   traverses the LCP interval tree and emits each maximal repeat with all of its occurrences. Matching compares
   bytes, not hashes.
3. An anchor with too many segments for one task is *skewed*. Its segments are deduplicated and counted, then searched
   recursively with longer anchors. At the last level an anchor covers a whole window, which eliminates the skew.

Texts are processed as UTF-8 bytes, null is treated as empty, and matches never cross document boundaries. Duplicate
rows count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import batches
from gridmart.llm.documents import let, row_key, text_or_empty
from gridmart.llm.shuffles import releasing_shuffles
from gridmart.llm.suffix_array import Segments, split_into_segments, find_occurrences
from gridmart.llm.whole_repeats import extend_to_maximal_repeats
from gridmart.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# For periodic text, the sorted suffixes can take a few hundred times as much memory as the segments.
_SCAN_BYTES = 256 * 1024


@dataclass(frozen=True)
class Repeats:
    """Finds substrings of at least ``min_length`` bytes that occur more than once, including overlapping occurrences.

    ``crowd`` is the skew threshold: the maximum segments per anchor sent to one task. It does not affect what is removed.
    """

    min_length: int = 200
    crowd: int = 1000

    def remove(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``doc_id, n_bytes, spans, kept`` for each row: the merged repeat spans and the remaining bytes.

        All occurrences are removed, including the first. ``kept`` is binary because a span may end mid-character.
        """
        texts = _to_keyed_bytes(docs)
        with releasing_shuffles(docs.sparkSession):
            matches_by_key = self._search(
                texts, self._anchor_lengths(), False, scratch
            ).groupBy("key")
            spans = scratch.keep(
                matches_by_key.agg(
                    F.collect_set(F.struct("start", "length")).alias("covered")
                )
            )
        texts_with_spans = texts.join(spans, "key", "left").select(
            "key.doc_id", "data", "covered"
        )
        schema = "doc_id long, n_bytes long, spans array<struct<start long, length long>>, kept binary"
        return texts_with_spans.mapInArrow(_remove_covered_spans, schema)

    def groups(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``repeat_id, length, n_occurrences, doc_id, start`` for each occurrence of a maximal repeat.

        The groups cover every repeated byte. A maximal repeat is omitted only if each of its per-segment fragments also
        occurs elsewhere, so that larger groups cover it. Duplicate rows are all counted but listed only once.
        """
        texts = _to_keyed_bytes(docs)
        fragments = scratch.keep(
            self._search(texts, self._anchor_lengths(), True, scratch).distinct()
        )
        return extend_to_maximal_repeats(
            fragments, texts.dropDuplicates(["key"]), scratch
        )

    def _anchor_lengths(self) -> list[int]:
        return [
            -(-self.min_length // 3),
            self.min_length - self.min_length // 16,
            self.min_length,
            self.min_length,
        ]

    def _search(
        self,
        texts: DataFrame,
        anchor_lengths: list[int],
        nested: bool,
        scratch: Scratch,
    ) -> DataFrame:
        """Return ``key, start, length, repeat_id, n_occurrences`` for the repeats in a ``key, data, copies`` table."""
        anchor_length, *remaining_lengths = anchor_lengths
        segments = scratch.keep(self._shared_segments(texts, anchor_length, scratch))
        is_skewed = (F.col("n_segments") > self.crowd) & F.lit(bool(remaining_lengths))
        partitioned_df = (
            segments.filter(~is_skewed)
            .drop("n_segments")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        schema = f"{_key_field_ddl(texts)}, start long, length long, repeat_id long, n_occurrences long"
        matches = partitioned_df.mapInArrow(partial(self._scan, nested), schema)

        skewed_df = segments.filter(is_skewed).withColumn(
            "content", F.unhex(F.sha2("data", 256))
        )
        if skewed_df.isEmpty():
            return matches
        deduped_df = skewed_df.groupBy(F.col("content").alias("key"), "data").agg(
            F.sum("copies").alias("copies")
        )
        segment_matches = self._search(
            scratch.keep(deduped_df), remaining_lengths, nested, scratch
        )
        segment_matches = segment_matches.withColumnsRenamed(
            {"key": "content", "start": "offset"}
        )
        skewed_matches = skewed_df.select("key", "start", "content").join(
            segment_matches, "content"
        )
        return matches.union(
            skewed_matches.withColumn("start", F.col("start") + F.col("offset")).select(
                *matches.columns
            )
        )

    def _shared_segments(
        self, texts: DataFrame, anchor_length: int, scratch: Scratch
    ) -> DataFrame:
        """Return the segments whose anchor occurs more than once, along with their bytes."""
        schema = f"{_key_field_ddl(texts)}, start long, length long, anchor long, recurs boolean"
        segments = scratch.keep(
            texts.mapInArrow(partial(self._cut, anchor_length), schema)
        )
        anchor_stats = segments.groupBy("anchor").agg(
            F.count("*").alias("n_segments"), F.bool_or("recurs").alias("recurs")
        )
        # Materialize first: AQE can split a skewed key in a join with a stored table, but not with an aggregate.
        shared_segments = segments.join(
            scratch.keep(
                anchor_stats.filter("n_segments > 1 OR recurs").drop("recurs")
            ),
            "anchor",
        )
        sorted_segments = F.sort_array(
            F.collect_set(F.struct("start", "length", "anchor", "n_segments"))
        )
        segments_by_key = scratch.keep(
            shared_segments.groupBy("key").agg(sorted_segments.alias("places"))
        )

        def add_segment_bytes(data: Column) -> Column:
            return F.transform(
                "places",
                lambda seg: seg.withField(
                    "data", data.substr(seg["start"] + 1, seg["length"])
                ),
            )

        return texts.join(segments_by_key, "key").select(
            "key", "copies", F.inline(let(F.col("data"), add_segment_bytes))
        )

    def _cut(self, anchor_length: int, text_batches: Batches) -> Batches:
        for batch in batches.slice_batches(text_batches, "data"):
            data, offsets = batches.flatten_bytes(batch["data"])
            if chunks := list(
                split_into_segments(data, offsets, self.min_length, anchor_length)
            ):
                segments = Segments(*map(np.concatenate, zip(*chunks)))
                row_idx = np.searchsorted(offsets, segments.start, "right") - 1
                recurs = segments.recurs | (batch["copies"].to_numpy()[row_idx] > 1)
                yield pa.record_batch(
                    [
                        batch["key"].take(row_idx),
                        segments.start - offsets[row_idx],
                        segments.length,
                        segments.anchor.view("i8"),
                        recurs,
                    ],
                    ["key", "start", "length", "anchor", "recurs"],
                )

    def _scan(self, nested: bool, segment_batches: Batches) -> Batches:
        for batch in batches.slice_batches_by_key(
            segment_batches, "anchor", "data", _SCAN_BYTES
        ):
            encoded = batch["data"].dictionary_encode()
            (data, offsets), codes = (
                batches.flatten_bytes(encoded.dictionary),
                encoded.indices.to_numpy(),
            )
            copies = np.bincount(codes, batch["copies"].to_numpy()).astype(np.int64)
            matches = find_occurrences(data, offsets, copies, self.min_length, nested)

            _, first_idx, group_idx = np.unique(
                matches.group, return_index=True, return_inverse=True
            )
            repeat_spans = zip(
                matches.start[first_idx].tolist(), matches.length[first_idx].tolist()
            )
            repeat_ids = np.array(
                [
                    xxhash.xxh3_64_intdigest(data[pos : pos + size])
                    for pos, size in repeat_spans
                ],
                np.uint64,
            )

            match_offsets = np.searchsorted(matches.start, offsets)
            match_counts = np.diff(match_offsets)[codes]
            row_idx = batches.offsets_to_parent_indices(
                batches.lengths_to_offsets(match_counts)
            )
            match_idx = batches.concat_ranges(match_offsets[codes], match_counts)
            start = (
                batch["start"].to_numpy()[row_idx]
                + matches.start[match_idx]
                - offsets[codes[row_idx]]
            )
            yield pa.record_batch(
                [
                    batch["key"].take(row_idx),
                    start,
                    matches.length[match_idx],
                    repeat_ids.view("i8")[group_idx[match_idx]],
                    matches.count[match_idx],
                ],
                ["key", "start", "length", "repeat_id", "n_occurrences"],
            )


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).alias("copies"),
    )


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _remove_covered_spans(text_batches: Batches) -> Batches:
    for batch in batches.slice_batches(text_batches, "data"):
        data, offsets = batches.flatten_bytes(batch["data"])
        row_idx = batches.offsets_to_parent_indices(
            batches.lengths_to_offsets(
                batch["covered"].value_lengths().fill_null(0).to_numpy()
            )
        )
        start, length = (
            field.to_numpy() for field in batch["covered"].flatten().flatten()
        )
        order = np.lexsort([start, row_idx])
        start = offsets[row_idx] + start[order]
        max_end = np.maximum.accumulate(start + length[order])

        run_starts = np.flatnonzero(
            batches.mark_run_starts(row_idx) | (start > np.roll(max_end, 1))
        )
        row_idx, start, length = (
            row_idx[run_starts],
            start[run_starts],
            np.maximum.reduceat(max_end, run_starts) - start[run_starts],
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [start - offsets[row_idx], length], ["start", "length"]
        )

        remaining = (
            offsets - batches.lengths_to_offsets(length)[span_offsets],
            np.delete(data, batches.concat_ranges(start, length)),
        )
        remaining = pa.Array.from_buffers(
            pa.large_binary(), len(batch), [None, *map(pa.py_buffer, remaining)]
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                np.diff(offsets),
                pa.ListArray.from_arrays(span_offsets, spans),
                remaining.cast(pa.binary()),
            ],
            ["doc_id", "n_bytes", "spans", "kept"],
        )
