"""Deduplicate conformed rows to one row per reading.

Each reload of a half-hour period adds a duplicate to the raw tables. Deduplication uses an aggregate rather
than a window: duplicates are combined map-side, so each task shuffles a reading only once, however many
duplicates it has. Ids are unique, so all selected values come from the same row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import (
    ALL_DAYS,
    COMMON_OTHER_FUELS,
    FOSSIL_FUELS,
    NATIONAL_REGION_ID,
    RENEWABLE_FUELS,
    DateRange,
)
from gridmart.functions.numbers import nan_to_null, tenths
from gridmart.operators.conform import filter_valid_periods
from gridmart.operators.frames import union_all

SERIES_KEY = ("grid_id", "region_id")
SERIES_DAY_KEY = (*SERIES_KEY, "period_date")
# The period comes first because sorts compare the first column fastest, and it has the highest cardinality.
READING_KEY = ("period_from", *SERIES_KEY)
NATIONAL_READING_KEY = ("period_from", "grid_id")
# Reading key before timestamp parsing. It follows the load order of the rows, which makes sorting fast.
UNPARSED_READING_KEY = ("grid_id", "from_text", "region_id")

NAMED_FUELS = RENEWABLE_FUELS + FOSSIL_FUELS


def get_latest_records(df: DataFrame, keys: Iterable[str], *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` from the row with the highest id for each key, including null values."""
    return df.groupBy(*keys).agg(
        F.max("id").alias("id"), *(F.max_by(name, "id").alias(name) for name in columns)
    )


def with_period_date(df: DataFrame) -> DataFrame:
    """Add ``period_date``, the date of ``period_from``."""
    return df.withColumn("period_date", F.col("period_from").cast("date"))


def national_readings(
    national: DataFrame, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Return the most recently loaded reading for each grid and period in ``date_range``."""
    filtered = (
        national
        if date_range == ALL_DAYS
        else national.filter(date_range.covers_text("from_text"))
    )
    value_cols = ("forecast_intensity", "actual_intensity", "intensity_index")
    readings = get_latest_records(
        filter_valid_periods(filtered), NATIONAL_READING_KEY, *value_cols
    ).drop("id")
    return with_period_date(readings).withColumn(
        "region_id", F.lit(NATIONAL_REGION_ID).cast("bigint")
    )


def deduplicate_regional_readings(
    regional: DataFrame, tie_break: Column | None = None
) -> DataFrame:
    """Return one intensity reading per region and period; the input repeats it on every fuel row.

    Values come from the first row ordered by fuel type. Ties resolve to the most recently loaded row or, for
    rows without ids, to the lowest ``tie_break``.
    """
    with_sort_key = regional.withColumn(
        "place",
        F.struct("fuel_type", F.bitwise_not("id") if tie_break is None else tie_break),
    )
    value_cols = ("to_text", "forecast_intensity", "intensity_index")
    deduplicated = with_sort_key.groupBy(*UNPARSED_READING_KEY).agg(
        *(F.min_by(name, "place").alias(name) for name in value_cols)
    )
    return filter_valid_periods(deduplicated).withColumn(
        "actual_intensity", F.lit(None).cast("int")
    )


def exclude_national_region(regional: DataFrame) -> DataFrame:
    """Filter out regional rows that incorrectly use the national region id."""
    return regional.filter(F.col("region_id") != NATIONAL_REGION_ID)


def combine_readings(national: DataFrame, regional: DataFrame) -> DataFrame:
    """Return exactly one reading per grid, region and period, with national readings as region 0."""
    regional_readings = deduplicate_regional_readings(
        exclude_national_region(regional)
    ).drop("period_to")
    return national_readings(national).unionByName(regional_readings)


def union_mix_rows(*fuel_dfs: DataFrame) -> DataFrame:
    """Union the national and regional fuel rows that have a valid period, without deduplicating."""
    columns = (
        "id",
        *READING_KEY,
        "period_to",
        "period_date",
        "fuel_type",
        "fuel_percentage",
    )
    return union_all(filter_valid_periods(df).select(*columns) for df in fuel_dfs)


def pivot_period_mixes(
    generation: DataFrame, regional: DataFrame | None = None
) -> DataFrame:
    """Pivot the generation mix to one row per grid, region and period, using each fuel's latest loaded row.

    The output has ``<fuel>_pct`` for the `NAMED_FUELS` and ``other_pct`` for the rest (null if there is no value);
    ``total_tenths``, the exact sum of all shares in tenths; and counts of fuels and non-null values.
    The region column is omitted when ``regional`` is not given.

    Common fuels are pivoted before the shuffle, so each period is shuffled as one row instead of nine.
    Any other fuel remains a separate row until the second aggregation.
    """
    # fuel_no is the fuel's index in this tuple, or 0 for any unlisted fuel.
    fuel_cols = ("local", *NAMED_FUELS, *COMMON_OTHER_FUELS)
    fuel_index = F.col("fuel_no")
    fuel_rows = union_all(
        [generation]
        if regional is None
        else [generation, exclude_national_region(regional)]
    ).withColumns(
        {
            "fuel_no": F.array_position(
                F.lit(list(fuel_cols[1:])), F.col("fuel_type")
            ).cast("int"),
            "share": nan_to_null("fuel_percentage"),
        }
    )
    pivoted = fuel_rows.groupBy(
        *UNPARSED_READING_KEY,
        F.when(fuel_index == 0, F.col("fuel_type")).alias("local_fuel"),
    ).agg(
        *(
            F.max_by("share", F.when(fuel_index == i, F.col("id"))).alias(name)
            for i, name in enumerate(fuel_cols)
        ),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, fuel_no)"))).alias("fuel_count"),
    )
    other_cols = (*COMMON_OTHER_FUELS, "local")
    return with_period_date(
        filter_valid_periods(pivoted)
        .groupBy(*(NATIONAL_READING_KEY if regional is None else READING_KEY))
        .agg(
            *(F.max(name).cast("double").alias(f"{name}_pct") for name in NAMED_FUELS),
            F.sum(
                F.when(
                    F.coalesce(*other_cols).isNotNull(),
                    sum_non_null(map(F.col, other_cols)),
                )
            ).alias("other_pct"),
            F.sum(sum_non_null(map(tenths, fuel_cols))).alias("total_tenths"),
            F.sum("fuel_count").alias("fuel_count"),
            F.sum(count_non_null(map(F.col, fuel_cols))).alias("value_count"),
        )
    )


def sum_non_null(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``values`` as a double, treating nulls as zero."""
    return reduce(
        add, (F.coalesce(value.cast("double"), F.lit(0.0)) for value in values)
    )


def count_non_null(values: Iterable[Column]) -> Column:
    """Return the row-wise count of non-null ``values``."""
    return reduce(add, (value.isNotNull().cast("int") for value in values))
