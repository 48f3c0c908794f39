"""Incrementally refreshes the national daily mix mart after a load, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import GENERATION
from gridmart.operators.conform import conform, filter_valid_periods
from gridmart.operators.frames import collect_distinct_dates
from gridmart.operators.loading import rows_to_insert
from gridmart.operators.marts import fuel_share_aggs
from gridmart.sources.table import Table

_SCHEMA = (
    "grid_id bigint, period_date date, fuel_type string, avg_percentage double, median_percentage double, "
    "min_percentage float, max_percentage float, periods_count bigint, refreshed boolean"
)


def national_mix_mart(spark: SparkSession, root: str) -> Table:
    """Return the mart table, partitioned by day. ``refreshed`` flags rows recomputed since the last full build."""
    return Table(spark, f"{root}/mart_national_daily_mix", _SCHEMA, ("period_date",))


def rebuild_mart(mart: Table, raw_generation: DataFrame) -> None:
    """Rebuild the mart from the full history."""
    mart.overwrite(_aggregate_daily_mix(raw_generation, refreshed=False))


def refresh_mart(
    mart: Table, staged: DataFrame, listed_files: DataFrame | None = None
) -> None:
    """Incrementally update the mart to match a full rebuild after the staged files are loaded.

    A staged file replaces all rows for its grid and day, so the new aggregates are computed from the staged rows
    without reading the raw table. Only partitions with a staged file are overwritten. ``listed_files`` provides
    the grid and date of every staged file, and is required if any of them are empty.
    """
    files = staged if listed_files is None else listed_files
    replaced_keys = files.select(
        "grid_id", F.col("file_date").alias("period_date")
    ).distinct()
    days = collect_distinct_dates(files, "file_date")
    unchanged_df = mart.read(days).join(
        replaced_keys, ["grid_id", "period_date"], "left_anti"
    )
    inserted_df = rows_to_insert(staged).withColumns(
        {"id": F.lit(None), "loaded_at": F.lit(None)}
    )
    mart.replace_days(
        unchanged_df.unionByName(_aggregate_daily_mix(inserted_df, refreshed=True)),
        covering=days,
    )


def _aggregate_daily_mix(raw_generation: DataFrame, *, refreshed: bool) -> DataFrame:
    grouped = filter_valid_periods(conform(raw_generation, GENERATION)).groupBy(
        "grid_id", "period_date", "fuel_type"
    )
    return grouped.agg(*fuel_share_aggs(), F.lit(refreshed).alias("refreshed"))
