"""Runs of consecutive half-hour periods with especially low or high carbon intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import PERIOD_MINUTES
from gridmart.functions.numbers import is_valid_intensity
from gridmart.functions.periods import to_epoch_minute, from_epoch_minute
from gridmart.operators.readings import SERIES_KEY, SERIES_DAY_KEY
from gridmart.operators.sequences import find_runs

_TWO_HOUR_PERIODS = 4


def find_lowest_intensity_windows(
    readings: DataFrame, num_periods: int = _TWO_HOUR_PERIODS
) -> DataFrame:
    """Find the ``num_periods`` consecutive periods with the lowest mean forecast per series and day.

    Ties go to the earliest window. Invalid forecasts are excluded, as is any window that would contain one.
    """
    minute = to_epoch_minute("period_from")
    # Sort by offset from the half-hour boundary first, so misaligned readings neither extend nor break aligned windows.
    day_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy(
        F.pmod(minute, PERIOD_MINUTES), "period_from"
    )
    is_contiguous = (
        F.lead(minute, num_periods - 1).over(day_window) - minute
        == (num_periods - 1) * PERIOD_MINUTES
    )
    forecast_sum = sum(
        F.lead("forecast_intensity", offset).over(day_window)
        for offset in range(num_periods)
    )
    candidate = F.when(
        is_contiguous, F.struct(forecast_sum.alias("total"), "period_from")
    )
    return (
        readings.filter(is_valid_intensity("forecast_intensity"))
        .withColumn("window", candidate)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.min("window").alias("best"), F.avg("forecast_intensity").alias("day_avg")
        )
        .filter(F.col("best").isNotNull())
        .select(
            *SERIES_DAY_KEY,
            F.col("best.period_from").alias("window_start"),
            (F.col("best.total") / num_periods).alias("window_avg"),
            "day_avg",
        )
    )


def find_high_intensity_runs(
    readings: DataFrame, min_periods: int = _TWO_HOUR_PERIODS
) -> DataFrame:
    """Find maximal runs of at least ``min_periods`` consecutive periods labelled high or very high."""
    label = F.coalesce("intensity_index", F.lit(""))
    flagged_readings = readings.withColumns(
        {
            "is_high": label.isin("high", "very high"),
            "very_high_periods": (label == "very high").cast("int"),
        }
    )
    runs = find_runs(
        flagged_readings,
        SERIES_KEY,
        continues=lambda gap_minutes: gap_minutes == PERIOD_MINUTES,
        same=["is_high"],
        totals=["very_high_periods"],
        peaks=["forecast_intensity"],
    )
    return runs.filter(F.col("is_high") & (F.col("periods") >= min_periods)).select(
        *SERIES_KEY,
        from_epoch_minute("first_minute").alias("spell_from"),
        from_epoch_minute(F.col("last_minute") + PERIOD_MINUTES).alias("spell_to"),
        F.col("periods").alias("periods_count"),
        "very_high_periods",
        F.col("forecast_intensity").alias("peak_forecast"),
    )
