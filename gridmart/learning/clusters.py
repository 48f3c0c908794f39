"""Cluster days by generation mix using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.analytics.mixes import CATEGORY_SHARES
from gridmart.domain import FUEL_CATEGORIES
from gridmart.operators.readings import SERIES_DAY_KEY
from gridmart.sources.scratch import Scratch

Centroids = Sequence[Sequence[float]]

# (renewable, fossil, other) shares for mostly renewable, mostly fossil, mostly other and balanced days.
INITIAL_CENTROIDS = (
    (80.0, 10.0, 10.0),
    (10.0, 80.0, 10.0),
    (10.0, 10.0, 80.0),
    (40.0, 40.0, 20.0),
)


def cluster_days(
    shares: DataFrame,
    scratch: Scratch,
    centroids: Centroids = INITIAL_CENTROIDS,
    max_iterations: int = 20,
) -> DataFrame:
    """Assign a one-based cluster ID and its centroid to each row of `compute_category_shares` output.

    Runs Lloyd's algorithm from fixed initial centroids, which MLlib does not support, so cluster IDs are stable
    across runs. Ties go to the lowest ID and empty clusters keep their centroid. Each iteration is a single
    aggregation over the materialized points that returns one row per cluster, so the query plan does not grow.
    """
    points_df = scratch.keep(shares.select(*SERIES_DAY_KEY, *CATEGORY_SHARES))
    cluster_id = F.lit(0)
    for _ in range(max_iterations):
        old_id = cluster_id
        cluster_id = _nearest_centroid(centroids)
        clusters = (
            points_df.groupBy(cluster_id.alias("number"))
            .agg(
                F.array(*map(F.avg, CATEGORY_SHARES)).alias("centre"),
                F.bool_or(cluster_id != old_id).alias("grew"),
            )
            .collect()
        )
        new_centroids = {cluster.number: cluster.centre for cluster in clusters}
        centroids = [
            new_centroids.get(i, centroid)
            for i, centroid in enumerate(centroids, start=1)
        ]
        if not any(cluster.grew for cluster in clusters):
            break

    centroid_cols = {
        f"centre_{category}": F.element_at(
            F.lit(list(coordinates)), F.col("cluster_no")
        )
        for category, coordinates in zip(FUEL_CATEGORIES, zip(*centroids))
    }
    return points_df.select(
        *SERIES_DAY_KEY, cluster_id.alias("cluster_no")
    ).withColumns(centroid_cols)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's ID. Using one array literal lets every iteration reuse the generated code."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(CATEGORY_SHARES)
        )

    distances = F.transform(
        F.lit([list(centroid) for centroid in centroids]), squared_distance
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
