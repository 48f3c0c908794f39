"""Aggregations for the daily marts.

Inputs are fact tables or their source rows. Marts group by natural keys and hash surrogate keys once per
output row, so no 32-character key is read or shuffled. Grouping by region and day keeps groups small even
for the largest grid, and every aggregate is partially computed before the shuffle. The median stores a
count per distinct value, so duplicate rows do not grow its buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import (
    ACCURATE_ERROR,
    CALENDAR,
    CLOSE_ERROR,
    NATIONAL_REGION_ID,
    PERIODS_PER_DAY,
    DateRange,
)
from gridmart.functions import keys
from gridmart.functions.fuels import fuel_category
from gridmart.functions.numbers import (
    merge_partial_means,
    nan_to_null,
    divide_half_up,
    partial_mean_aggs,
    rounded_ratio,
)
from gridmart.functions.periods import parse_period
from gridmart.operators.frames import evaluate_once

_REGION_DAY_KEY = ("grid_id", "period_date", "region_id")


def intensity_aggs() -> list[Column]:
    """Return the daily aggregates for the intensity mart variants that omit the index label."""
    return [
        F.count("*").alias("periods_count"),
        F.avg("forecast_intensity").alias("avg_forecast_intensity"),
        F.avg("actual_intensity").alias("avg_actual_intensity"),
        F.min("actual_intensity").alias("min_actual_intensity"),
        F.max("actual_intensity").alias("max_actual_intensity"),
        _completeness_pct(F.count("actual_intensity")),
    ]


def fuel_share_aggs() -> list[Column]:
    """Return the fuel share aggregates. The mean is unweighted because the source provides no volumes."""
    share = nan_to_null("fuel_percentage")
    return [
        F.avg(share).alias("avg_percentage"),
        F.median(share.cast("double")).alias("median_percentage"),
        F.min(share).alias("min_percentage"),
        F.max(share).alias("max_percentage"),
        F.count("*").alias("periods_count"),
    ]


def daily_intensity(fact: DataFrame, calendar: DateRange = CALENDAR) -> DataFrame:
    """Aggregate intensity per region and day, with the most frequent label; ties go to the first by code point.

    Readings are pre-aggregated by label, so finding the mode takes only a few rows per day.
    """
    label_stats = fact.groupBy(*_REGION_DAY_KEY, "intensity_index").agg(
        F.count("*").alias("periods"),
        F.min("actual_intensity").alias("lowest"),
        F.max("actual_intensity").alias("highest"),
        *partial_mean_aggs("forecast_intensity", "actual_intensity"),
    )
    label = F.col("intensity_index")
    daily_stats = label_stats.groupBy(*_REGION_DAY_KEY).agg(
        F.sum("periods").alias("periods_count"),
        merge_partial_means("forecast_intensity").alias("avg_forecast_intensity"),
        merge_partial_means("actual_intensity").alias("avg_actual_intensity"),
        F.min("lowest").alias("min_actual_intensity"),
        F.max("highest").alias("max_actual_intensity"),
        _completeness_pct(F.sum("actual_intensity_count")),
        F.min_by(
            label, F.when(label.isNotNull(), F.struct(-F.col("periods"), label))
        ).alias("dominant_index"),
    )
    return daily_stats.select(
        keys.surrogate_key(*_REGION_DAY_KEY).alias("daily_intensity_key"),
        *_dimension_keys(calendar),
        "*",
    )


def daily_generation_mix(fact: DataFrame, calendar: DateRange = CALENDAR) -> DataFrame:
    """Compute the mean, exact median, minimum and maximum of each fuel's share per region and day."""
    return (
        fact.groupBy(*_REGION_DAY_KEY, "fuel_type")
        .agg(*fuel_share_aggs())
        .select(
            keys.surrogate_key(*_REGION_DAY_KEY, "fuel_type").alias(
                "daily_generation_key"
            ),
            *_dimension_keys(calendar),
            keys.fuel_key().alias("fuel_key"),
            "*",
            fuel_category("fuel_type").alias("fuel_category"),
        )
    )


def compute_forecast_errors(readings: DataFrame) -> DataFrame:
    """Return readings that have an actual value, with their error, percentage error and accuracy band.

    The error is actual minus forecast. The percentage error is stored as integer hundredths so that its
    means are exact; it is null when the actual is 0. A missing forecast is classified as "off".
    """
    actual = F.col("actual_intensity").cast("bigint")
    error = actual - F.col("forecast_intensity")
    abs_error = F.abs(error)
    band = (
        F.when(abs_error <= ACCURATE_ERROR, "accurate")
        .when(abs_error <= CLOSE_ERROR, "close")
        .otherwise("off")
    )
    return readings.filter(F.col("actual_intensity").isNotNull()).withColumns(
        {
            "signed_error": error,
            "pct_error_hundredths": divide_half_up(abs_error * 10_000, actual),
            "accuracy_band": band,
        }
    )


def forecast_accuracy(fact: DataFrame, calendar: DateRange = CALENDAR) -> DataFrame:
    """Compute bias, mean absolute percentage error and the "accurate" and "off" rates per region and day."""

    def pct_in_band(band: str) -> Column:
        return rounded_ratio(
            F.count_if(F.col("accuracy_band") == band) * 100, F.count("*"), 1
        )

    def decimal_sum(name: str) -> Column:
        return F.sum(F.col(name).cast("decimal(18, 0)"))

    mean_hundredths = divide_half_up(
        decimal_sum("pct_error_hundredths"), F.count("pct_error_hundredths")
    )
    daily_stats = (
        compute_forecast_errors(fact)
        .groupBy(*_REGION_DAY_KEY)
        .agg(
            F.count("*").alias("periods_with_actual"),
            rounded_ratio(
                decimal_sum("signed_error"), F.count("signed_error"), 2
            ).alias("avg_error"),
            (mean_hundredths / 100).alias("avg_pct_error"),
            pct_in_band("accurate").alias("pct_accurate"),
            pct_in_band("off").alias("pct_off"),
        )
    )
    primary_key = keys.surrogate_key(*_REGION_DAY_KEY).alias("forecast_accuracy_key")
    return daily_stats.select(primary_key, *_dimension_keys(calendar), "*")


def conform_staged_readings(staged: DataFrame) -> DataFrame:
    """Map staged national rows to the warehouse column names, leaving timestamps as strings."""
    return staged.select(
        "grid_id",
        "file_date",
        F.col("from_text").alias("period_from"),
        F.col("to_text").alias("period_to"),
        parse_period("from_text").cast("date").alias("period_date"),
        F.col("intensity_forecast").alias("forecast_intensity"),
        F.col("intensity_actual").alias("actual_intensity"),
        "intensity_index",
    )


def national_daily_intensity(readings: DataFrame) -> DataFrame:
    """Build the data lake variant of the intensity mart: national only, with no index label or dimension keys."""
    day = F.col("period_date")
    dated_readings = evaluate_once(readings, period_date=day).filter(day.isNotNull())
    region = F.lit(NATIONAL_REGION_ID).cast("bigint").alias("region_id")
    daily_stats = dated_readings.groupBy("grid_id", "period_date", region).agg(
        *intensity_aggs()
    )
    return daily_stats.withColumn("sk_daily_intensity", keys.lake_key(*_REGION_DAY_KEY))


def _completeness_pct(actual_count: Column) -> Column:
    return rounded_ratio(actual_count * 100, F.lit(PERIODS_PER_DAY), 1).alias(
        "actual_completeness_pct"
    )


def _dimension_keys(calendar: DateRange) -> list[Column]:
    date_key = F.when(calendar.covers("period_date"), keys.date_key("period_date"))
    return [date_key.alias("date_key"), keys.region_key().alias("region_key")]
