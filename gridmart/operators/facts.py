"""Builds the half-hourly fact tables: intensity by period and region, generation by period, region and fuel.

Only the date key is looked up, as the calendar bounds the size of its dimension. The region and fuel
dimensions grow with the data, and joining to a renamed region would cause fan-out. Their keys are
hashes of columns already in the fact tables, so recomputing them gives the same keys without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import CALENDAR, DateRange
from gridmart.functions import keys
from gridmart.operators.conform import filter_valid_periods
from gridmart.operators.dimensions import build_date_dimension
from gridmart.operators.readings import deduplicate_regional_readings

_PERIOD_COLUMNS = ("grid_id", "period_from", "period_to", "period_date", "region_id")
_INTENSITY_COLUMNS = ("forecast_intensity", "actual_intensity", "intensity_index")


def intensity_rows(
    national_df: DataFrame, regional_df: DataFrame, tie_break: Column | None = None
) -> DataFrame:
    """Union the national rows that have a valid period, including duplicates, with one row per region and period."""
    columns = (*_PERIOD_COLUMNS, *_INTENSITY_COLUMNS)
    return (
        filter_valid_periods(national_df)
        .select(*columns)
        .unionByName(
            deduplicate_regional_readings(regional_df, tie_break).select(*columns)
        )
    )


def intensity_fact(
    rows: DataFrame, calendar: DateRange = CALENDAR, *passthrough_columns: str
) -> DataFrame:
    """Add surrogate and foreign keys to the output of `intensity_rows`, keeping any ``passthrough_columns``."""
    return _with_date_key(rows, calendar).select(
        keys.intensity_key().alias("intensity_key"),
        "date_key",
        keys.region_key().alias("region_key"),
        *_PERIOD_COLUMNS,
        *_INTENSITY_COLUMNS,
        *passthrough_columns,
    )


def generation_fact(
    rows: DataFrame, calendar: DateRange = CALENDAR, *passthrough_columns: str
) -> DataFrame:
    """Add surrogate and foreign keys to the output of `union_mix_rows`, keeping any ``passthrough_columns``."""
    return _with_date_key(rows, calendar).select(
        keys.generation_key().alias("generation_key"),
        "date_key",
        keys.region_key().alias("region_key"),
        keys.fuel_key().alias("fuel_key"),
        *_PERIOD_COLUMNS,
        "fuel_type",
        "fuel_percentage",
        *passthrough_columns,
    )


def _with_date_key(rows: DataFrame, calendar: DateRange) -> DataFrame:
    """Add ``date_key``. Rows outside the calendar are kept, with a null key.

    The keys are looked up in an array with one entry per calendar day, because a join would not preserve row order.
    """
    sorted_dates = F.sort_array(F.collect_list(F.struct("full_date", "date_key")))
    date_keys = (
        build_date_dimension(rows.sparkSession, calendar)
        .agg(sorted_dates["date_key"])
        .scalar()
    )
    return rows.withColumn(
        "date_key", F.get(date_keys, F.datediff("period_date", F.lit(calendar.first)))
    )
