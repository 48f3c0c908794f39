"""DataFrame helpers for unions, skew-aware joins and query plan tuning."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcasting this many narrow rows takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# A key with more rows than this is a hot key, too large for a single task.
HOT_KEY_ROWS = 1_000_000
# Only the largest hot keys are salted. Any key beyond this limit has less than 0.1% of all rows.
_MAX_HOT_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that later filters do not recompute them.

    The optimiser pushes a filter below a projection by inlining the expressions, so each would be
    recomputed for every reference. It cannot push a filter below the generator that produces the column.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(computed_struct)))


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct non-null dates. The calendar bounds the result size, regardless of row count."""
    return {day for (day,) in df.select(column).distinct().collect() if day is not None}


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table, broadcasting or salting to avoid skew.

    The lookup is broadcast if it is within the row and byte limits. Both are measured, unless the caller passes
    ``lookup_row_count`` for a key-only table. Otherwise the join keys of ``df`` are counted and only hot keys are
    salted, using a row hash so that predicate pushdown still works. ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df, lookup_row_count):
        return df.join(F.broadcast(lookup_df), keys, how)
    salt_counts_df = _compute_hot_key_salts(df, keys)
    if salt_counts_df is None:
        return df.join(lookup_df.hint("merge"), keys, how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(F.broadcast(salt_counts_df), keys, "left").fillna(
            1, ["salts"]
        )

    salted_df = (
        with_salt_count(df)
        .withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.col("salts")))
        .drop("salts")
    )
    replicated_df = (
        with_salt_count(lookup_df)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .drop("salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def fits_broadcast(lookup_df: DataFrame, lookup_row_count: int | None = None) -> bool:
    """Check if a table is small enough to broadcast. Pass ``lookup_row_count`` to skip measuring a key-only table."""
    if lookup_row_count is not None:
        return lookup_row_count <= MAX_BROADCAST_ROWS
    row_count, size_bytes = lookup_df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _compute_hot_key_salts(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return each hot key with the number of ``salts`` it needs, or None if there are no hot keys."""
    salt_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / HOT_KEY_ROWS).alias("salts")
    )
    hot_keys = (
        salt_counts_df.filter("salts > 1")
        .orderBy(F.desc("salts"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        df.sparkSession.createDataFrame(hot_keys, salt_counts_df.schema)
        if hot_keys.num_rows
        else None
    )
