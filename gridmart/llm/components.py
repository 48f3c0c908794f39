"""Connected components by iterative graph contraction, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.sources.scratch import Scratch


def merge_components(
    members: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Relabel the ``component`` column to merge components connected by the two-column ``edges`` DataFrame.

    In each iteration, every component takes the smallest label in its neighbourhood and self-loops are dropped.
    A star graph converges in one iteration. Labels must be randomly ordered (e.g. hashes) so that the number of
    iterations is logarithmic in the graph size. Each iteration is materialised to shared storage.
    """
    edges = scratch.keep(_normalise_edges(edges.toDF("low", "high")))
    while not edges.isEmpty():
        label_map = scratch.keep(
            edges.groupBy(F.col("high").alias("old")).agg(F.min("low").alias("new"))
        )
        edges = scratch.keep(
            _normalise_edges(
                _relabel(_relabel(edges, "low", label_map), "high", label_map)
            )
        )
        members = _relabel(members, "component", label_map)
    return scratch.keep(members)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
    )
    return ordered.filter("low < high").distinct()


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = df.join(label_map.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
