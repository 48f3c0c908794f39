"""Queries that build each warehouse model individually, for all grids and without running its data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import GENERATION, INTENSITY, REGIONAL, Dataset
from gridmart.operators import dimensions, facts, marts
from gridmart.operators.conform import (
    register_staging_views,
    filter_valid_periods,
    staging_view,
)
from gridmart.operators.history import build_region_name_history
from gridmart.operators.readings import union_mix_rows
from gridmart.plans.store import Store
from gridmart.queries import conformed


def stg_national_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of national readings with parsed timestamps."""
    return _register_staging_view(INTENSITY, conformed.national(spark, data_dir))


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the national mix with parsed timestamps and normalised fuel names."""
    return _register_staging_view(GENERATION, conformed.generation(spark, data_dir))


def stg_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of regional rows with parsed timestamps and normalised fuel names."""
    return _register_staging_view(REGIONAL, conformed.regional(spark, data_dir))


def dim_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fuel dimension: every fuel in the national or regional data, with its category."""
    fuels_df = dimensions.build_fuel_dimension(
        conformed.generation(spark, data_dir), conformed.regional(spark, data_dir)
    )
    return _materialise_model("dim_fuel", fuels_df)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension: every region with its names, plus a national row for each grid."""
    return _materialise_model(
        "dim_region",
        dimensions.build_region_dimension(
            *conformed.by_dataset(spark, data_dir).values()
        ),
    )


def region_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of region names, with exactly one current row per region."""
    history_df = build_region_name_history(conformed.regional(spark, data_dir))
    return Store.in_scratch(spark).save("region_name_history", history_df)


def fct_half_hourly_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intensity fact table by period and region, with its dimension keys."""
    return _materialise_model(
        "fct_half_hourly_intensity", _read_intensity_rows(spark, data_dir)
    )


def fct_half_hourly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the generation fact table by period, region and fuel, with its dimension keys."""
    return _materialise_model(
        "fct_half_hourly_generation", _read_mix_rows(spark, data_dir)
    )


def mart_daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily intensity per region, with completeness and the dominant index label."""
    return _materialise_model(
        "mart_daily_intensity",
        marts.daily_intensity(_read_intensity_rows(spark, data_dir)),
    )


def mart_daily_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, exact median and range of each fuel's share per region."""
    return _materialise_model(
        "mart_daily_generation_mix",
        marts.daily_generation_mix(_read_mix_rows(spark, data_dir)),
    )


def mart_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily forecast bias, percentage error and the shares of accurate and high-error periods."""
    return _materialise_model(
        "mart_forecast_accuracy",
        marts.forecast_accuracy(
            filter_valid_periods(conformed.national(spark, data_dir))
        ),
    )


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy mart's detail rows: error, percentage error and band per period with an actual reading."""
    return marts.compute_forecast_errors(
        filter_valid_periods(conformed.national(spark, data_dir))
    ).select(
        "id",
        "grid_id",
        "period_from",
        "forecast_intensity",
        "actual_intensity",
        "signed_error",
        (F.col("pct_error_hundredths") / 100).alias("pct_error"),
        "accuracy_band",
    )


def _read_intensity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.intensity_rows(
        conformed.national(spark, data_dir), conformed.regional(spark, data_dir)
    )


def _read_mix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_mix_rows(
        conformed.generation(spark, data_dir), conformed.regional(spark, data_dir)
    )


def _register_staging_view(dataset: Dataset, df: DataFrame) -> DataFrame:
    register_staging_views({dataset: df})
    return staging_view(df, dataset)


def _materialise_model(model: str, df: DataFrame) -> DataFrame:
    warehouse = Store.in_scratch(df.sparkSession).warehouse
    warehouse.publish(model, df)
    return warehouse.table(model).read()
