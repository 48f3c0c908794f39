"""Publishing to the lake, curating its mart, and reconciling that mart against the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import DATASETS, INTENSITY, Dataset
from gridmart.plans.lake import (
    Lake,
    compare_versions,
    copy_files,
    curate_daily_intensity,
    curate_marts,
    list_published_files,
    publish,
    verify_equivalence,
    verify_marts,
)
from gridmart.plans.store import Store
from gridmart.sources.inputs import read_raw_tables, read_staged_tables, read_table


def publish_staged_to_lake(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = DATASETS
) -> DataFrame:
    """Publish the selected staged tables to the lake; list the published files with their control totals."""
    lake = Store.in_scratch(spark).lake
    publish(lake, read_staged_tables(spark, data_dir, datasets))
    return list_published_files(lake)


def lake_daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national daily intensity mart from the lake's staged files, independently of the warehouse."""
    lake = Store.in_scratch(spark).lake
    lake.raw(INTENSITY).overwrite(read_table(spark, data_dir, INTENSITY.staged_table))
    curate_daily_intensity(lake)
    return lake.daily_intensity.read()


def mart_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily intensity metrics differ between the warehouse and the lake, per grid and day."""
    return compare_versions(*_read_raw_and_staged(spark, data_dir)).selectExpr(
        "grid_id",
        "period_date",
        "status",
        "differing_metrics",
        "warehouse_periods_count as warehouse_periods",
        "lake_periods_count as lake_periods",
        "warehouse_avg_actual",
        "lake_avg_actual",
    )


def verify_mart_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per grid whether daily intensity matches between the warehouse and the lake on their common dates."""
    return verify_equivalence(
        Store.in_scratch(spark).lake, *_read_raw_and_staged(spark, data_dir)
    )


def lake_full_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish all staged data to a lake, curate all three marts, and reconcile each row against the warehouse."""
    lake = Lake(spark, location) if location else Store.in_scratch(spark).lake
    copy_files(lake, read_staged_tables(spark, data_dir))
    curate_marts(lake)
    return verify_marts(lake, read_raw_tables(spark, data_dir))


def _read_raw_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, INTENSITY.raw_table), read_table(
        spark, data_dir, INTENSITY.staged_table
    )
