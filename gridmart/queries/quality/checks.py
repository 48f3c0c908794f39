"""Declared data tests and diagnostics that list violations. An empty result means there are no violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import INTENSITY, REGIONAL
from gridmart.operators import checks
from gridmart.operators.conform import staging_view
from gridmart.operators.data_tests import INTENSITY_IN_RANGE
from gridmart.operators.readings import pivot_period_mixes
from gridmart.plans.store import Store
from gridmart.plans.warehouse import audit
from gridmart.queries import conformed
from gridmart.sources.inputs import read_raw_tables


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared test on the sources, dimensions, facts and marts, and report its failure count."""
    return audit(Store.in_scratch(spark).warehouse, read_raw_tables(spark, data_dir))


def mart_hold_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed tests that would block publishing, per grid and mart."""
    warehouse = Store.in_scratch(spark).warehouse
    audit(warehouse, read_raw_tables(spark, data_dir))
    return warehouse.hold_reasons()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every staging view column and flag required columns that contain any."""
    return checks.count_nulls(conformed.by_dataset(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the region dimension and the fact tables."""
    return checks.find_duplicate_keys(conformed.by_dataset(spark, data_dir))


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates by period, region and fuel, and report whether they are identical or conflicting."""
    return checks.find_duplicate_shares(
        conformed.generation(spark, data_dir), conformed.regional(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index labels in the raw tables that are not accepted values."""
    return checks.find_unknown_labels(
        read_raw_tables(spark, data_dir, [INTENSITY, REGIONAL])
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows: dates outside the calendar, and mixes without an intensity reading."""
    return checks.count_orphans(conformed.by_dataset(spark, data_dir))


def check_intensity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find national rows whose forecast or actual intensity is out of range."""
    out_of_range_df = staging_view(
        conformed.national(spark, data_dir), INTENSITY
    ).filter(INTENSITY_IN_RANGE.offends())
    return out_of_range_df.select(
        "id", "grid_id", "period_from", "forecast_intensity", "actual_intensity"
    )


def check_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half-hour periods whose fuel shares do not sum to approximately 100."""
    mixes = pivot_period_mixes(
        conformed.generation(spark, data_dir), conformed.regional(spark, data_dir)
    )
    return checks.find_incomplete_mixes(mixes)


def check_regional_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regional half-hour periods whose fuel rows have conflicting intensity values."""
    return checks.find_inconsistent_regional_periods(
        conformed.regional(spark, data_dir)
    )
