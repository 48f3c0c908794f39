"""Skew-resistant exact deduplication using salted aggregation.

Duplicates are aggregated in three stages: within each task, across tasks that share a salt, and across salts.
Each stage groups by the full content as well as its digest, so a hash collision never merges different texts.
For any one text, a task receives one row per upstream task with its salt, or one row per salt.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The row with the
longest original text is kept, with ties broken by the smallest ``doc_id``, nulls last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.documents import (
    WHITESPACE_PATTERN,
    select_rows_by_key,
    row_key,
    text_or_empty,
)
from gridmart.llm.shuffles import releasing_shuffles
from gridmart.sources.scratch import Scratch

NUM_SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return F.sha2(content, 256)


def group_exact_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Assign every row to a duplicate group, returning ``doc_id, keep_id, group_size, kept, digest``.

    Rows with the same id and text all count towards ``group_size`` and share one ``kept`` value. Empty input gives
    an empty result.
    """
    hashed = _normalise_and_hash(docs, salts, digest)
    groups = _aggregate_salted_groups(hashed, salts)
    group_lookup = scratch.keep(groups.drop("content"))
    join_keys = ["digest", "lane"]
    if not group_lookup.groupBy("digest").count().filter("count > 1").isEmpty():
        # Hash collision: different texts share a digest, so the join key must include the content.
        group_lookup = groups
        join_keys = [*join_keys, "content"]

    # Salt the join on "lane" to spread large duplicate groups across tasks.
    members = hashed.join(
        group_lookup.withColumn("lane", F.explode("lanes")), join_keys
    )
    return members.select(
        "candidate.key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("candidate") == F.col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, scratch: Scratch, salts: int = NUM_SALTS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns, even when entire rows are duplicated."""
    groups = _aggregate_salted_groups(_normalise_and_hash(docs, salts, sha256), salts)
    with releasing_shuffles(docs.sparkSession):
        return select_rows_by_key(docs, scratch.keep(groups.select("winner.key")))


def _normalise_and_hash(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        row_key().alias("key"),
    )
    normalised = docs.select(
        sort_key.alias("candidate"),
        F.pmod(F.hash("doc_id"), F.lit(salts)).alias("lane"),
        F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("content"),
    )
    return normalised.withColumn("digest", digest(F.col("content")))


def _aggregate_salted_groups(hashed: DataFrame, salts: int) -> DataFrame:
    # The salt is constant per partition, so the partial aggregate deduplicates locally before the first shuffle.
    salted = hashed.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("candidate").alias("winner"),
        F.count("*").alias("group_size"),
        F.collect_set("lane").alias("lanes"),
    )
    return partial_groups.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        F.array_distinct(F.flatten(F.collect_list("lanes"))).alias("lanes"),
    )
