"""Regional rankings and comparisons with the national forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.operators.readings import SERIES_KEY, SERIES_DAY_KEY

_GRID_DAY_KEYS = ("grid_id", "period_date")


def rank_regions_daily(regional: DataFrame) -> DataFrame:
    """Rank regions by ascending mean forecast within each grid and day. Ties share a rank.

    ``rank_change`` is positive when a region's rank has improved since the previous calendar day.
    """
    daily_means = (
        regional.filter(F.col("forecast_intensity").isNotNull())
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.avg("forecast_intensity").alias("avg_forecast"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_date")
    has_previous_day = F.lag("period_date").over(series_window) == F.date_sub(
        "period_date", 1
    )
    return daily_means.join(
        _rank_distinct_means(daily_means), [*_GRID_DAY_KEYS, "avg_forecast"]
    ).select(
        *_GRID_DAY_KEYS,
        "region_id",
        "avg_forecast",
        "day_rank",
        "regions_ranked",
        F.when(
            has_previous_day, F.lag("day_rank").over(series_window) - F.col("day_rank")
        ).alias("rank_change"),
    )


def compute_gap_to_national(regional: DataFrame, national: DataFrame) -> DataFrame:
    """Compute each region's forecast gap (regional minus national) and correlation over periods with both forecasts."""
    forecast = F.col("forecast_intensity")
    national_forecast = F.col("national_forecast")
    baseline = national.select(
        "period_from", "grid_id", forecast.alias("national_forecast")
    ).filter(national_forecast.isNotNull())
    gap = forecast.cast("bigint") - national_forecast
    both_vary = (F.min(forecast) < F.max(forecast)) & (
        F.min(national_forecast) < F.max(national_forecast)
    )
    correlation = F.try_divide(
        F.covar_pop(forecast, national_forecast),
        F.stddev_pop(forecast) * F.stddev_pop(national_forecast),
    )
    return (
        regional.filter(forecast.isNotNull())
        .join(baseline, ["period_from", "grid_id"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("paired_periods"),
            F.avg(gap).alias("avg_gap"),
            F.avg(F.abs(gap)).alias("avg_abs_gap"),
            F.count_if(gap < 0).alias("cleaner_periods"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def _rank_distinct_means(daily_means: DataFrame) -> DataFrame:
    """Rank the distinct means per grid and day without sorting all of a grid's regions in a single task.

    Tied regions are aggregated into one row with a count. Means are then sorted within 1 gCO2/kWh bands, and
    only the per-band counts are sorted across the whole day.
    """
    distinct_means = (
        daily_means.groupBy(*_GRID_DAY_KEYS, "avg_forecast")
        .count()
        .withColumn("band", F.floor("avg_forecast"))
    )
    day_window = Window.partitionBy(*_GRID_DAY_KEYS)
    band_window = Window.partitionBy(*_GRID_DAY_KEYS, "band").orderBy("avg_forecast")
    region_count = F.col("count")
    band_offsets = (
        distinct_means.groupBy(*_GRID_DAY_KEYS, "band")
        .agg(F.sum(region_count).alias("count"))
        .select(
            *_GRID_DAY_KEYS,
            "band",
            (F.sum(region_count).over(day_window.orderBy("band")) - region_count).alias(
                "in_lower_bands"
            ),
            F.sum(region_count).over(day_window).cast("int").alias("regions_ranked"),
        )
    )
    rank = (
        F.col("in_lower_bands")
        + F.sum(region_count).over(band_window)
        - region_count
        + 1
    )
    return distinct_means.join(band_offsets, [*_GRID_DAY_KEYS, "band"]).select(
        *_GRID_DAY_KEYS,
        "avg_forecast",
        rank.cast("int").alias("day_rank"),
        "regions_ranked",
    )
