"""Carbon intensity reports by time and region. Readings are deduplicated by region and half-hour period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.analytics import calendar, regions, spells
from gridmart.operators.readings import (
    combine_readings,
    national_readings,
    deduplicate_regional_readings,
    exclude_national_region,
)
from gridmart.queries import conformed


def calendar_intensity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each region's intensity by month and weekday/weekend, with subtotals and a total."""
    return calendar.build_monthly_rollup(_load_readings(spark, data_dir))


def half_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's weekday and weekend profiles from forecast quantiles per half-hour period."""
    return calendar.build_daily_profiles(_load_readings(spark, data_dir))


def daily_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each grid's regions by ascending daily intensity, with the day-over-day rank change."""
    return regions.rank_regions_daily(
        deduplicate_regional_readings(conformed.regional(spark, data_dir))
    )


def regional_gap_to_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap and correlation between each region's forecast and its grid's national forecast."""
    regional = deduplicate_regional_readings(
        exclude_national_region(conformed.regional(spark, data_dir))
    )
    return regions.compute_gap_to_national(
        regional, national_readings(conformed.national(spark, data_dir))
    )


def greenest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two-hour window with the lowest forecast intensity per region and day, for demand shifting."""
    return spells.find_lowest_intensity_windows(_load_readings(spark, data_dir))


def high_intensity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive periods labelled high or very high that last at least two hours."""
    return spells.find_high_intensity_runs(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_readings(
        conformed.national(spark, data_dir), conformed.regional(spark, data_dir)
    )
