"""Builds the date, fuel and region dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import (
    CALENDAR,
    NATIONAL_REGION_ID,
    NATIONAL_REGION_NAME,
    DateRange,
)
from gridmart.functions import keys
from gridmart.functions.fuels import fuel_category
from gridmart.functions.periods import is_weekend
from gridmart.operators.frames import union_all

# Day and month names are right-padded with spaces to the longest name, matching SQL's to_char.
_NAME_WIDTH = 9


def build_date_dimension(
    spark: SparkSession, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return one row per calendar day. ``day_of_week`` ranges from 0 (Sunday) to 6 (Saturday)."""
    offsets_df = spark.range(0, len(calendar.days()), numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(calendar.first), F.col("id").cast("int")).alias("full_date")
    )
    day = F.col("full_date")
    return dates_df.select(
        keys.date_key(day).alias("date_key"),
        day,
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.month(day).alias("month_number"),
        F.rpad(F.date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        is_weekend(day).alias("is_weekend"),
    )


def build_fuel_dimension(*fuel_dfs: DataFrame) -> DataFrame:
    """Return the distinct fuel types across the DataFrames, with their categories."""
    fuel_types_df = union_all(df.select("fuel_type") for df in fuel_dfs).distinct()
    return fuel_types_df.select(
        keys.fuel_key().alias("fuel_key"),
        "fuel_type",
        fuel_category("fuel_type").alias("fuel_category"),
    )


def build_region_dimension(
    national_df: DataFrame, generation_df: DataFrame, regional_df: DataFrame
) -> DataFrame:
    """Return one row per region and distinct pair of names, plus a national row for each grid.

    A renamed region has several rows with the same key, which the uniqueness tests are meant to report.
    """
    columns = ("grid_id", "region_id", "dno_region", "region_shortname")
    regions_df = regional_df.select(*columns, F.lit(True).alias("is_regional"))
    distinct_df = union_all(
        [regions_df, national_df.select("grid_id"), generation_df.select("grid_id")]
    ).distinct()
    regional_struct = F.when(F.col("is_regional"), F.struct(*columns, "is_regional"))
    national_struct = F.struct(
        "grid_id",
        F.lit(NATIONAL_REGION_ID).cast("bigint").alias("region_id"),
        *(F.lit(NATIONAL_REGION_NAME).alias(name) for name in columns[2:]),
        F.lit(False).alias("is_regional"),
    )
    dimension_df = distinct_df.select(
        F.inline(F.array_compact(F.array(regional_struct, national_struct)))
    ).distinct()
    return dimension_df.select(keys.region_key().alias("region_key"), *columns)
