"""Reports on the generation mix and its relationship to carbon intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.analytics import mixes
from gridmart.operators.readings import (
    combine_readings,
    national_readings,
    pivot_period_mixes,
)
from gridmart.queries import conformed


def daily_fuel_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable, fossil and other shares of generation per region and day."""
    generation = conformed.generation(spark, data_dir)
    regional = conformed.regional(spark, data_dir)
    return mixes.compute_category_shares(pivot_period_mixes(generation, regional))


def intensity_with_mix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region and half-hour period, with its intensity and a column for each main fuel."""
    national, generation, regional = conformed.by_dataset(spark, data_dir).values()
    return mixes.join_readings_with_mix(
        combine_readings(national, regional), pivot_period_mixes(generation, regional)
    )


def intensity_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each grid's actual intensity by renewable share, in buckets of ten percentage points."""
    readings = national_readings(conformed.national(spark, data_dir))
    return mixes.aggregate_intensity_by_renewable_share(
        readings, pivot_period_mixes(conformed.generation(spark, data_dir))
    )


def approx_mix_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the lower, median and upper quantiles of each fuel's share across a grid's history and regions."""
    return mixes.compute_share_quantiles(
        conformed.generation(spark, data_dir), conformed.regional(spark, data_dir)
    )
