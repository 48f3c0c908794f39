"""Freshness, completeness and timeliness monitoring for the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import FIRST_RUN_DATE, get_target_date
from gridmart.operators import monitoring
from gridmart.queries import conformed


def freshness_gate(
    spark: SparkSession, data_dir: str, target: date = get_target_date(FIRST_RUN_DATE)
) -> DataFrame:
    """Report whether the target date has been loaded and how far the data lags, per grid and raw table."""
    return monitoring.freshness(conformed.by_dataset(spark, data_dir), target)


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in every half-hourly time series in the raw tables."""
    return monitoring.find_series_gaps(conformed.by_dataset(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days that were loaded late or more than once, per grid and raw table."""
    return monitoring.compute_load_lateness(conformed.by_dataset(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count and approximate distinct series and reading counts, by day and overall."""
    return monitoring.profile_distinct_counts(conformed.by_dataset(spark, data_dir))


def dim_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of grids that reported any data and complete data."""
    return monitoring.compute_calendar_coverage(conformed.national(spark, data_dir))
