"""Column expressions and joins shared by all document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id long, text_hash long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Struct fields are null-safe in joins."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id cast to string. A null id gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_sample_candidate(
    sample_hash: Column, sample_size: int, population_size: Column
) -> Column:
    """Check whether a 64-bit hash may be among the ``sample_size`` smallest. About twice that many rows pass.

    Use this as a prefilter for a top-k, where every task would otherwise emit k rows.
    """
    return (sample_hash / 2.0**64 + 0.5) * population_size <= 2 * sample_size


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, quality`` row per id, dropping null ids, values other than 0 or 1 and conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return ranges.filter(F.col("quality") == F.col("highest")).drop("highest")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per `row_key` in ``keys.key``. Duplicate rows are combined before the shuffle."""
    row = F.struct("*")
    keyed = docs.select(row_key().alias("key"), row.alias("row"))
    deduplicated = keyed.groupBy("key").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    )
    return deduplicated.join(keys.select("key"), "key", "left_semi").select("row.*")
