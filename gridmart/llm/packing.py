"""Bin-pack tokenized documents to minimize the number of training sequences.

Only documents longer than a sequence are split. Packing is planned on the histogram of chunk lengths, whose size is
the sequence length. Chunks are then indexed within each length, and the index determines their slot in the plan.
Texts are read and tokenized once and never shuffled. Token ids are shuffled once, without skew, to join their index.

Null is treated as empty text, which yields a single EOS token. Every row is packed, even if its id or text is a
duplicate.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm import batches
from gridmart.llm.configuration_lp import Configuration, plan_bins
from gridmart.llm.tokens import Encoder
from gridmart.sources.scratch import Scratch

# Chunks of the same length are indexed in shards (the ``lane`` column) so that a common length does not cause task
# skew. Shard size is capped at roughly this many chunks and this fraction of all chunks.
CHUNKS_PER_SHARD = 250_000
_SHARD_FRACTION = 0.001


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and split documents, returning ``doc_id, piece, start, length, ids_crc32`` and optionally ``ids``.

    Only a document's first chunk can be shorter than ``capacity``. The tokenizer file is read on the driver and
    shipped in the task closure. The checksum is computed over little-endian 32-bit token ids.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )

    def tokenize_and_chunk(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bytes.decode())
        eos = np.array([eos_id], np.uint32)
        for batch in batches.slice_batches(
            record_batches, "text", 2 * batches.SLICE_BYTES
        ):
            encoded = encoder.encode(batch["text"])
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, eos)], dtype="<u4"
            )
            doc_lengths = np.array([len(tokens) + 1 for tokens in encoded])
            n_chunks = -(-doc_lengths // capacity)
            row = np.repeat(np.arange(len(encoded)), n_chunks)
            chunk_index = batches.concat_ranges(0 * n_chunks, n_chunks)
            ends = doc_lengths[row] - (n_chunks[row] - 1 - chunk_index) * capacity
            lengths = np.minimum(ends, capacity)
            offsets = batches.lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(row),
                "piece": chunk_index.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_chunk, schema
    )


def pack_chunks(
    chunks: DataFrame,
    scratch: Scratch,
    capacity: int = 2048,
    lane_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Packing is deterministic and leaves no gaps."""
    materialized = scratch.keep(chunks.withColumn("part", F.spark_partition_id()))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy("length").count().collect():
        histogram[length] = count
    first_indices, first_sequence_ids, offsets = _build_slots(plan_bins(histogram))

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def lookup_slot(chunk_indices: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_indices, chunk_indices.to_numpy(), "right") - 1
        sequence_ids = (
            first_sequence_ids[slot] + chunk_indices.to_numpy() - first_indices[slot]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slot]], ["sequence_id", "offset"]
        )

    indexed = _index_by_length(materialized, histogram, lane_pieces)
    return indexed.withColumn("place", lookup_slot("number")).select(
        *chunks.columns, "place.*"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's tokens and its chunks' documents and offsets."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _index_by_length(
    chunks: DataFrame, histogram: np.ndarray, lane_pieces: int
) -> DataFrame:
    """Add ``number``, a global zero-based chunk index ordered by length.

    Identical chunks in one materialized partition (``part``) form a run, and shards hold only run counts, so neither
    token ids nor duplicate rows accumulate in a shard. Runs of identical chunks are adjacent, so partitioning does
    not affect the result.
    """
    length = F.col("length").cast("int")
    chunk_key = F.struct("doc_id", "piece", "start", "ids_crc32")
    lane_pieces = min(lane_pieces, int(histogram.sum() * _SHARD_FRACTION) + 1)
    n_shards = F.from_json(
        F.lit(str((histogram // lane_pieces + 1).tolist())), "array<long>"
    )[length]
    n_shorter = F.from_json(
        F.lit(str(batches.lengths_to_offsets(histogram).tolist())), "array<long>"
    )[length]

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    sharded = chunks.withColumns(
        {
            "lane": F.pmod(F.xxhash64(chunk_key), n_shards),
            "run": F.struct(chunk_key.alias("identity"), "length", "part"),
        }
    )
    shards = (
        sharded.groupBy("length", "lane")
        .count()
        .withColumn("first", n_shorter + count_preceding("lane", "length"))
    )
    runs = (
        sharded.groupBy("length", "lane", "run")
        .count()
        .join(shards.drop("count"), ["length", "lane"])
    )
    run_offsets = runs.select(
        "run",
        (F.col("first") + count_preceding("run", "length", "lane")).alias("first"),
    )
    ranked = sharded.withColumn(
        "turn", F.row_number().over(Window.partitionBy("run").orderBy("part"))
    )
    return ranked.join(run_offsets.hint("merge"), "run").withColumn(
        "number", F.col("first") + F.col("turn") - 1
    )


def _build_slots(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first chunk index, first sequence id and offset of each configuration slot, ordered by length."""
    slots = sorted(
        (length, first_sequence_id, offset, count)
        for (configuration, count), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(configuration, accumulate(configuration, initial=0))
    )
    _, first_sequence_ids, offsets, counts = np.array(slots, np.int64).reshape(-1, 4).T
    return batches.lengths_to_offsets(counts)[:-1], first_sequence_ids, offsets
