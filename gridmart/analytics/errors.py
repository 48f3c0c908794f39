"""Error metrics for the national forecast. Error is always actual minus forecast."""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import ACCURATE_ERROR
from gridmart.functions.numbers import is_valid_intensity

_BAND_SCHEMA = (
    "grid_id bigint, rounds int, outlier_count bigint, kept_count bigint, "
    "mean_error double, stddev_error double, min_error bigint, max_error bigint"
)


def get_valid_forecast_errors(readings: DataFrame) -> DataFrame:
    """Filter to readings with both a valid forecast and a valid actual, and add an ``error`` column."""
    forecast = F.col("forecast_intensity")
    actual = F.col("actual_intensity")
    return readings.filter(
        is_valid_intensity(forecast) & is_valid_intensity(actual)
    ).withColumn("error", actual.cast("bigint") - forecast)


def compute_rolling_accuracy(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute error metrics per grid and day over a trailing window of ``window_days`` calendar days.

    The window runs over pre-aggregated daily sums rather than individual readings.
    """
    error = F.col("error")
    daily_aggs = (
        get_valid_forecast_errors(readings)
        .groupBy("grid_id", "period_date")
        .agg(
            F.count("*").alias("periods"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
            F.count_if(F.abs(error) <= ACCURATE_ERROR).alias("accurate"),
        )
        .withColumn("day_no", F.unix_date("period_date"))
    )
    trailing_window = (
        Window.partitionBy("grid_id").orderBy("day_no").rangeBetween(1 - window_days, 0)
    )

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(trailing_window)

    return daily_aggs.select(
        "grid_id",
        "period_date",
        F.count("*").over(trailing_window).cast("int").alias("days_count"),
        rolling_sum("periods").alias("periods_count"),
        (rolling_sum("signed") / rolling_sum("periods")).alias("bias"),
        (rolling_sum("absolute") / rolling_sum("periods")).alias("mae"),
        F.sqrt(rolling_sum("squared") / rolling_sum("periods")).alias("rmse"),
        rolling_sum("accurate").alias("accurate_periods"),
    )


def compute_sigma_clipped_stats(readings: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute sigma-clipped error statistics per grid, including outlier and iteration counts.

    Each iteration removes errors more than ``num_stddevs`` standard deviations from the mean of the remaining
    errors, until no outliers are left. Spark builds each grid's error histogram once. The iterations then trim
    its tails using integer arithmetic, so an error exactly on the threshold is never misclassified.
    """

    def clip_histogram(histogram: pa.Table) -> pa.Table:
        bins = deque(
            sorted(zip(histogram["error"].to_pylist(), histogram["count"].to_pylist()))
        )
        count, total, sum_squares = (
            sum(error**power * n for error, n in bins) for power in range(3)
        )
        initial_count, iterations = count, 0
        while True:
            scaled_variance = count * sum_squares - total**2
            outliers = []
            for end_index, pop_bin in ((0, bins.popleft), (-1, bins.pop)):
                while (
                    count * bins[end_index][0] - total
                ) ** 2 > num_stddevs**2 * scaled_variance:
                    outliers.append(pop_bin())
            if not outliers:
                break
            iterations += 1
            for error, n in outliers:
                count = count - n
                total = total - error * n
                sum_squares = sum_squares - error**2 * n
        return pa.table(
            {
                "grid_id": histogram["grid_id"][:1],
                "rounds": pa.array([iterations], pa.int32()),
                "outlier_count": [initial_count - count],
                "kept_count": [count],
                "mean_error": [total / count],
                "stddev_error": [scaled_variance**0.5 / count],
                "min_error": [bins[0][0]],
                "max_error": [bins[-1][0]],
            }
        )

    error = F.col("actual_intensity").cast("bigint") - F.col("forecast_intensity")
    histograms = (
        readings.filter(error.isNotNull())
        .groupBy("grid_id", error.alias("error"))
        .count()
    )
    return histograms.groupBy("grid_id").applyInArrow(clip_histogram, _BAND_SCHEMA)
