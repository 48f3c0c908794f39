"""National forecast accuracy, bias correction and imputation of missing actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.analytics import errors, filling, smoothing
from gridmart.operators.readings import national_readings
from gridmart.queries import conformed


def rolling_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error over a trailing seven-day window."""
    return errors.compute_rolling_accuracy(
        national_readings(conformed.national(spark, data_dir))
    )


def clipped_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grid's normal forecast error range by sigma clipping until no outliers remain."""
    return errors.compute_sigma_clipped_stats(
        national_readings(conformed.national(spark, data_dir))
    )


def smoothed_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each forecast using the exponentially smoothed error of the grid's preceding half-hour periods."""
    return smoothing.correct_forecast_bias(
        national_readings(conformed.national(spark, data_dir))
    )


def fill_missing_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available national intensity per half-hour period: actual, interpolated or forecast."""
    return filling.impute_intensity(
        national_readings(conformed.national(spark, data_dir))
    )
