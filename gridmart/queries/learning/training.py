"""Queries that train a model on the input tables and return its fitted parameters or predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmart.learning import anomalies, clusters, emission_factors, forecasting, labels
from gridmart.operators.readings import (
    combine_readings,
    national_readings,
    pivot_period_mixes,
)
from gridmart.queries import conformed
from gridmart.queries.analytics.mixes import daily_fuel_category_share
from gridmart.sources.scratch import Scratch

# By default, models train on data before this date and score data on or after it.
TRAINING_CUTOFF = date(2026, 3, 29)


def cluster_daily_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the daily generation mixes of all regions into four clusters."""
    return clusters.cluster_days(
        daily_fuel_category_share(spark, data_dir), Scratch(spark)
    )


def fit_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each grid's emission factor per fuel from its actual intensity and generation mix."""
    readings = national_readings(conformed.national(spark, data_dir))
    return emission_factors.fit_factors(readings, conformed.generation(spark, data_dir))


def learn_forecast_correction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Correct national forecasts on or after the cutoff using a model of each grid's historical errors."""
    return forecasting.correct_forecasts(
        conformed.national(spark, data_dir), cutoff, Scratch(spark)
    )


def learn_day_ahead_intensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict day-ahead intensity from actuals only, as a fallback for the published forecast."""
    return forecasting.predict_day_ahead(conformed.national(spark, data_dir), cutoff)


def learn_index_labels(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the index label of each new reading, to repair missing and misspelt labels."""
    return labels.predict_labels(
        conformed.national(spark, data_dir), cutoff, Scratch(spark)
    )


def learn_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per region and day, with the main contributing feature."""
    national, generation, regional = conformed.by_dataset(spark, data_dir).values()
    return anomalies.score_days(
        combine_readings(national, regional),
        pivot_period_mixes(generation, regional),
        Scratch(spark),
    )
