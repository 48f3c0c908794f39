"""Record-level validation, flattening and profiling of landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import DATASETS, GENERATION, INTENSITY, REGIONAL, Dataset
from gridmart.functions.periods import is_stray
from gridmart.operators.flatten import flatten
from gridmart.operators.landing import parse_day_files
from gridmart.operators.monitoring import compute_file_coverage
from gridmart.operators.schema_drift import profile_json_paths
from gridmart.operators.validation import (
    validate_records,
    select_valid_records,
    select_validation_results,
)
from gridmart.sources.inputs import read_landed_files, read_table
from gridmart.sources.scratch import Scratch


def validate_intensity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each national intensity record, with coerced values for valid records."""
    return select_validation_results(
        _read_and_validate(spark, data_dir, INTENSITY),
        from_text=F.col("from_text"),
        to_text=F.col("to_text"),
        forecast=F.col("intensity.forecast"),
        actual=F.col("intensity.actual"),
        intensity_index=F.col("intensity.index"),
    )


def validate_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each national mix record, with entry count and share total if valid."""
    return select_validation_results(
        _read_and_validate(spark, data_dir, GENERATION),
        from_text=F.col("from_text"),
        to_text=F.col("to_text"),
        entry_count=F.size("generationmix"),
        perc_sum=_array_sum("generationmix.perc", "double"),
    )


def validate_regional_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each regional record, with region and fuel entry counts if valid."""
    return select_validation_results(
        _read_and_validate(spark, data_dir, REGIONAL),
        from_text=F.col("from_text"),
        region_count=F.size("regions"),
        entry_count=F.size(F.flatten("regions.generationmix")),
        forecast_sum=_array_sum("regions.intensity.forecast", "bigint"),
    )


def flatten_national_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid national intensity records to one row each, flagging those outside their file's date."""
    return _read_flattened_rows(spark, data_dir, INTENSITY).withColumn(
        "is_stray", is_stray()
    )


def flatten_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid national mix records to one row per half-hour period and fuel."""
    return _read_flattened_rows(spark, data_dir, GENERATION)


def flatten_regional_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid regional records to one row per half-hour period, region and fuel."""
    return _read_flattened_rows(spark, data_dir, REGIONAL)


def landed_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each grid, dataset and day has a complete file, to identify what needs refetching."""
    return compute_file_coverage(
        read_table(spark, data_dir, "landed_files"),
        _read_and_validate(spark, data_dir, *DATASETS),
    )


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type received from the source, with when it was first and last seen."""
    return profile_json_paths(
        parse_day_files(read_landed_files(spark, data_dir)), Scratch(spark)
    )


def _read_and_validate(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> DataFrame:
    return validate_records(
        parse_day_files(read_landed_files(spark, data_dir)), datasets
    )


def _read_flattened_rows(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return flatten(
        select_valid_records(_read_and_validate(spark, data_dir, dataset), dataset),
        dataset,
    )


def _array_sum(array_column: str, data_type: str) -> Column:
    return F.aggregate(array_column, F.lit(0).cast(data_type), lambda acc, x: acc + x)
