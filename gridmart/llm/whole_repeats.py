"""Extend repeat fragments, which are maximal within their segments, to repeats that are maximal in the full texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.sources.scratch import Scratch


def extend_to_maximal_repeats(
    fragments: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Extend fragment occurrences (``key, start, length, repeat_id, n_occurrences``) within texts (``key, data``).

    A fragment is extended while all of its occurrences match. The longest common prefix of a set of strings equals
    that of its minimum and maximum, so a min/max aggregation is enough and no group has to be collected.
    """
    leading_df = _add_covering_spans(fragments).join(
        scratch.keep(_find_leading_parts(fragments, scratch)), "repeat_id"
    )
    start = F.col("start")
    end = F.col("start") + F.col("length")
    # Hex-encode first, because reverse() supports strings but not binary.
    left_context = F.reverse(
        F.hex(
            F.col("data").substr(F.col("span_start") + 1, start - F.col("span_start"))
        )
    )
    right_context = F.col("data").substr(end + 1, F.col("span_end") - end)
    bounds = (
        leading_df.join(texts, "key")
        .groupBy("repeat_id")
        .agg(
            F.min(left_context),
            F.max(left_context),
            F.min(right_context),
            F.max(right_context),
        )
    )
    extensions = bounds.toDF(
        "repeat_id", "least_before", "most_before", "least_after", "most_after"
    ).select(
        "repeat_id",
        F.shiftright(_common_prefix_length("least_before", "most_before"), 1).alias(
            "left"
        ),
        _common_prefix_length("least_after", "most_after").alias("right"),
    )
    length = F.col("left") + F.col("length") + F.col("right")
    extended_df = leading_df.join(scratch.keep(extensions), "repeat_id").select(
        F.xxhash64("origin.key", F.col("origin.start") - F.col("left"), length).alias(
            "repeat_id"
        ),
        length.alias("length"),
        "n_occurrences",
        "key",
        (start - F.col("left")).alias("start"),
    )
    return extended_df.distinct().select(
        "repeat_id", "length", "n_occurrences", "key.doc_id", "start"
    )


def _find_leading_parts(fragments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``repeat_id, origin`` (first occurrence), skipping fragments that continue another at the same locations."""
    origins = scratch.keep(
        fragments.groupBy("repeat_id").agg(
            F.min(F.struct("key", "start")).alias("origin")
        )
    )
    positions_hash = F.bit_xor(
        F.xxhash64("key", F.col("start") - F.col("origin.start"))
    ).alias("places")
    fingerprints = (
        fragments.join(origins, "repeat_id")
        .groupBy("repeat_id", "origin", "length")
        .agg(positions_hash)
    )
    window_spec = Window.partitionBy("origin.key", "places").orderBy("origin.start")
    is_continuation = F.lag(F.col("origin.start") + F.col("length"), default=-1).over(
        window_spec
    ) >= F.col("origin.start")
    return (
        fingerprints.withColumn("continues", is_continuation)
        .filter("NOT continues")
        .select("repeat_id", "origin")
    )


def _add_covering_spans(fragments: DataFrame) -> DataFrame:
    """Add the merged span of repeated bytes containing each occurrence, which bounds how far it can be extended."""
    end = F.col("start") + F.col("length")
    window_spec = Window.partitionBy("key").orderBy("start", "length")
    prev_max_end = F.coalesce(
        F.max(end).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(-1),
    )
    with_boundaries = fragments.withColumn(
        "opens", F.when(F.col("start") > prev_max_end, F.col("start"))
    )
    with_span_start = with_boundaries.withColumn(
        "span_start", F.max("opens").over(window_spec)
    )
    return with_span_start.withColumn(
        "span_end", F.max(end).over(Window.partitionBy("key", "span_start"))
    )


def _common_prefix_length(min_col: str, max_col: str) -> Column:
    """Return the longest common prefix length of two ordered values, using binary search."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        is_match = F.substring(min_col, F.lit(1), acc + step) == F.substring(
            max_col, F.lit(1), acc + step
        )
        return F.when(
            (acc + step <= F.octet_length(min_col)) & is_match, acc + step
        ).otherwise(acc)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(31))]), F.lit(0), extend_prefix
    )
