"""Reads and conforms the raw tables in a directory. Most queries use these as their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import GENERATION, INTENSITY, REGIONAL, Dataset
from gridmart.operators.conform import conform, conform_all
from gridmart.sources.inputs import read_raw_tables, read_table


def national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed national intensity rows."""
    return conform(read_table(spark, data_dir, INTENSITY.raw_table), INTENSITY)


def generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed national generation mix rows."""
    return conform(read_table(spark, data_dir, GENERATION.raw_table), GENERATION)


def regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed regional intensity and mix rows."""
    return conform(read_table(spark, data_dir, REGIONAL.raw_table), REGIONAL)


def by_dataset(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Return the conformed rows keyed by dataset, in the order national intensity, generation, regional."""
    return conform_all(read_raw_tables(spark, data_dir))
