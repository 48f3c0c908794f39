"""Intensity aggregates by month, day type and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.domain import CALENDAR, DateRange
from gridmart.functions.numbers import merge_partial_means, partial_mean_aggs
from gridmart.functions.periods import half_hour_slot, is_weekend
from gridmart.operators.readings import SERIES_KEY, SERIES_DAY_KEY

_QUANTILES = {"p10_forecast": 0.1, "median_forecast": 0.5, "p90_forecast": 0.9}


def build_monthly_rollup(
    readings: DataFrame, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Aggregate each series by month and day type, with subtotals labelled ``all``. Means are over readings.

    Readings are pre-aggregated by day, so the four grouping sets expand daily rows instead of readings,
    and the distinct date count becomes a row count.
    """
    daily_aggs = (
        readings.filter(calendar.covers("period_date"))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("periods"),
            F.max("forecast_intensity").alias("peak"),
            *partial_mean_aggs("forecast_intensity", "actual_intensity"),
        )
    )
    dimensions = {
        "month_label": F.col("period_date").cast("string").substr(1, 7),
        "day_type": F.when(is_weekend("period_date"), "weekend").otherwise("weekday"),
    }
    grouping_sets = [
        [*SERIES_KEY, *cols] for cols in (dimensions, ["month_label"], ["day_type"], [])
    ]
    return (
        daily_aggs.withColumns(dimensions)
        .groupingSets(grouping_sets, *SERIES_KEY, *dimensions)
        .agg(
            F.sum("periods").alias("periods_count"),
            F.count("*").alias("days_count"),
            merge_partial_means("forecast_intensity").alias("avg_forecast"),
            F.max("peak").alias("max_forecast"),
            merge_partial_means("actual_intensity").alias("avg_actual"),
        )
        .fillna("all", list(dimensions))
    )


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of each series' forecast per half-hour slot, for weekdays and weekends.

    Each group grows by about one reading a day, regardless of grid size. Its readings are spread across tasks,
    so they are shuffled without map-side aggregation: each partial aggregate would be larger than the reading.
    """
    forecast = F.col("forecast_intensity")
    time_of_week = {
        "is_weekend": is_weekend("period_date"),
        "slot": half_hour_slot("period_from"),
    }
    quantiles = F.percentile(forecast, list(_QUANTILES.values()))
    return (
        readings.filter(forecast.isNotNull())
        .withColumns(time_of_week)
        .repartition(*SERIES_KEY, *time_of_week)
        .groupBy(*SERIES_KEY, *time_of_week)
        .agg(
            F.count("*").alias("periods_count"),
            F.avg(forecast).alias("avg_forecast"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
