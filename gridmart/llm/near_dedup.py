"""Near-duplicate detection using min-max hash LSH, with every edge verified against the full shingle sets.

1. All documents with the same shingle set collapse into one *node*.
2. Nodes whose signatures match on a band share a bucket. Each is compared with the bucket's pivot, so a cluster
   of near-duplicates is connected with a number of comparisons linear in its size.
3. Buckets whose non-pivot members still span several components are resolved exactly by prefix filtering: two sets
   can be similar only if they share one of their rarest shingles. This prunes large groups of documents that have
   only boilerplate in common.

No bucket is capped, expanded into all pairs or sent to a single task. Comparisons run in tiles of bounded size. Every
aggregate is materialized before it is joined back, because only then can adaptive query execution split a skewed
bucket, shingle or component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.batches import mark_run_starts, slice_batches, slice_batches_by_key
from gridmart.llm.components import merge_components
from gridmart.llm.documents import ROW_KEY_TYPE, select_rows_by_key, row_key
from gridmart.llm.minmax import (
    meets_jaccard_threshold,
    compute_band_keys,
    build_shingle_sets,
)
from gridmart.llm.shuffles import releasing_shuffles
from gridmart.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# Each set counts as at least this many shingles when sizing tiles, which bounds the number of short texts per tile.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, a pair at exactly 80% shares no bucket with probability 6e-7. Shingles are compared as
    64-bit hashes. ``tile_shingles`` is the size of each side of a tile and does not affect results.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts never match. Null ids
    sort last. Rows with the same id and text get the same result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    band_size: int = 5
    tile_shingles: int = 200_000

    def components(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept`` per row. A component's id is its smallest ``doc_id``."""
        with releasing_shuffles(docs.sparkSession):
            assignments = self._leaders(docs, scratch)
        return assignments.select(
            "key.doc_id",
            "n_shingles",
            F.col("leader.doc_id").alias("component_id"),
            (F.col("key") == F.col("leader")).alias("kept"),
        )

    def drop(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Drop near-duplicates, keeping exactly one row per component with all of its columns."""
        with releasing_shuffles(docs.sparkSession):
            return select_rows_by_key(
                docs,
                scratch.keep(
                    self._leaders(docs, scratch).filter("key = leader").select("key")
                ),
            )

    def _leaders(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``key, n_shingles, leader`` per row, where ``leader`` is the key of its component's representative."""
        keyed_docs = docs.select(row_key().alias("key"), "text")
        schema = (
            f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
        )
        sketches = scratch.keep(keyed_docs.mapInArrow(self._sketch, schema))
        non_empty = sketches.filter("n_shingles > 0")
        distinct_sets = non_empty.groupBy("digest", "n_shingles").agg(
            F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
                "first"
            ),
            F.first("buckets").alias("buckets"),
        )
        # Hashing a single long is a bijection, so node ids are unique and randomly ordered.
        nodes = scratch.keep(
            distinct_sets.withColumn(
                "node", F.xxhash64(F.monotonically_increasing_id())
            )
        )

        clustered = nodes.join(self._link(nodes, keyed_docs, scratch), "node", "left")
        clustered = clustered.withColumn("component", F.coalesce("component", "node"))
        leaders = scratch.keep(
            clustered.groupBy("component").agg(F.min("first")["key"].alias("leader"))
        )
        assignments = non_empty.join(
            clustered.join(leaders, "component").select("digest", "leader"), "digest"
        )
        all_rows = assignments.unionByName(
            sketches.filter("n_shingles = 0"), allowMissingColumns=True
        )
        return all_rows.select(
            "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
        )

    def _link(
        self, nodes: DataFrame, keyed_docs: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Compute connected components as ``node, component`` for nodes that share a bucket with another node."""
        entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        bucket_bounds = entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.max("node").alias("last")
        )
        pivots = scratch.keep(bucket_bounds.filter("pivot < last").drop("last"))
        entries = scratch.keep(entries.join(pivots, "bucket").filter("node != pivot"))

        candidates = nodes.join(
            entries.select(
                F.explode(F.array("node", "pivot")).alias("node")
            ).distinct(),
            "node",
        )
        texts = keyed_docs.dropDuplicates(["key"]).join(
            candidates.select("node", "n_shingles", "first.key"), "key"
        )
        texts = scratch.keep(texts.drop("key"))

        members = texts.select("node", "n_shingles", F.col("node").alias("component"))
        pivot_pairs = scratch.keep(
            entries.select(
                F.col("pivot").alias("host"), F.col("node").alias("guest")
            ).distinct()
        )
        members = merge_components(
            members, self._confirm(pivot_pairs, members, texts, scratch), scratch
        )

        by_bucket = entries.join(members, "node").groupBy("bucket")
        split_buckets = scratch.keep(
            by_bucket.agg(
                (F.min("component") < F.max("component")).alias("divided")
            ).filter("divided")
        )
        unresolved = scratch.keep(
            members.join(
                entries.join(split_buckets, "bucket").select("node"),
                "node",
                "left_semi",
            )
        )
        prefix_pairs = scratch.keep(
            self._share_rare_shingles(unresolved, texts, scratch)
        )
        members = merge_components(
            members, self._confirm(prefix_pairs, unresolved, texts, scratch), scratch
        )
        return members.select("node", "component")

    def _share_rare_shingles(
        self, members: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Find candidate component pairs by prefix filtering, as ``host`` (the larger component) and ``guest``."""
        member_texts = members.join(texts.select("node", "text"), "node")
        sets = member_texts.mapInArrow(
            self._list_shingles,
            "node long, n_shingles long, component long, set array<long>",
        )
        shingles = (
            scratch.keep(sets).withColumn("shingle", F.explode("set")).drop("set")
        )
        shared_shingles = scratch.keep(
            shingles.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter("frequency > 1")
        )

        # Given the rarest shingle two sets share, only more frequent shingles can add to their overlap. This gives an
        # upper bound, ``reach``, on the size of the other set. Shingles unique to one set rank as the rarest.
        max_overlap = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
            .cast("long")
        )
        max_other_size = F.floor(
            max_overlap * (100 + self.percent) / self.percent
        ) - F.col("n_shingles")
        prefixes = shingles.join(shared_shingles, "shingle").withColumn(
            "reach", max_other_size
        )
        prefixes = prefixes.filter(
            100 * F.col("reach") >= self.percent * F.col("n_shingles")
        )
        postings = scratch.keep(
            prefixes.groupBy("shingle", "component").agg(
                F.min("n_shingles").alias("size"),
                F.max("reach").alias("reach"),
                F.bool_or(F.col("reach") >= F.col("n_shingles")).alias(
                    "may_be_smaller"
                ),
            )
        )

        sizes = members.groupBy("component").agg(
            F.struct(F.count("*"), F.col("component").alias("id")).alias("rank")
        )
        postings = postings.join(scratch.keep(sizes), "component")
        candidates = (
            postings.filter("may_be_smaller")
            .alias("a")
            .join(postings.alias("b"), "shingle")
        )
        candidates = candidates.filter(
            "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        )
        larger_id = F.greatest("a.rank", "b.rank")["id"]
        smaller_id = F.least("a.rank", "b.rank")["id"]
        return candidates.select(
            larger_id.alias("host"), smaller_id.alias("guest")
        ).distinct()

    def _confirm(
        self, pairs: DataFrame, members: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the component pairs in which a member of ``host`` is similar to a member of ``guest``.

        Each host's members are hash-partitioned into blocks, as are the combined members of its guests. A tile pairs
        one host block with one guest block.
        """
        host_components = pairs.select(
            "host", F.explode(F.array("host", "guest")).alias("component")
        ).distinct()
        pair_members = scratch.keep(host_components.join(members, "component"))
        is_guest = F.col("component") != F.col("host")
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
        block_counts = pair_members.groupBy("host").agg(
            F.ceil(F.sum(F.when(~is_guest, weight)) / self.tile_shingles).alias(
                "host_blocks"
            ),
            F.ceil(F.sum(F.when(is_guest, weight)) / self.tile_shingles).alias(
                "guest_blocks"
            ),
        )
        opposite_blocks = F.sequence(
            F.lit(0),
            F.when(is_guest, F.col("host_blocks")).otherwise(F.col("guest_blocks")) - 1,
        )
        host_block = F.when(is_guest, F.col("facing")).otherwise(
            F.pmod("node", "host_blocks")
        )
        guest_block = F.when(is_guest, F.pmod("node", "guest_blocks")).otherwise(
            F.col("facing")
        )
        tiled = pair_members.join(scratch.keep(block_counts), "host").withColumn(
            "facing", F.explode(opposite_blocks)
        )
        tiled = tiled.select(
            "node",
            "host",
            "component",
            F.xxhash64("host", host_block, guest_block).alias("tile"),
        )
        tiles = (
            tiled.join(texts.select("node", "text"), "node")
            .drop("node")
            .repartition("tile")
        )
        return tiles.sortWithinPartitions("tile", "host", is_guest).mapInArrow(
            self._compare, "host long, guest long"
        )

    def _sketch(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], self.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(sets.values[start:end])
                for start, end in pairwise(sets.offsets)
            ]
            band_keys = compute_band_keys(sets, self.bands, self.band_size)
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * self.bands, band_keys.ravel()
            )
            sizes = np.diff(sets.offsets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "buckets": buckets,
                }
            )

    def _list_shingles(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], self.shingle_words)
            shingle_lists = pa.ListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            )
            yield batch.select(["node", "n_shingles", "component"]).append_column(
                "set", shingle_lists
            )

    def _compare(self, batches: Batches) -> Batches:
        for batch in slice_batches_by_key(batches, "tile", "text"):
            sets = build_shingle_sets(batch["text"], self.shingle_words)
            tile, host, component = (
                batch[name].to_numpy() for name in ("tile", "host", "component")
            )
            tile_starts = np.flatnonzero(mark_run_starts(tile) | mark_run_starts(host))
            has_match = np.zeros(len(batch), bool)
            for start, end in pairwise([*tile_starts, len(batch)]):
                guest_start = start + np.count_nonzero(
                    component[start:end] == host[start]
                )
                if start < guest_start < end:
                    is_similar = meets_jaccard_threshold(
                        sets.part(start, guest_start),
                        sets.part(guest_start, end),
                        self.percent,
                    )
                    has_match[guest_start:end] = is_similar.any(axis=0)
            yield pa.record_batch(
                {"host": host[has_match], "guest": component[has_match]}
            )
