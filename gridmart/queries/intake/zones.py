"""Ingestion steps that process a date range of landed files through the zones, each with a per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import ALL_DAYS, DateRange
from gridmart.operators.landing import parse_day_files, select_rejected_records
from gridmart.operators.validation import validate_records
from gridmart.plans import intake
from gridmart.plans.store import Store
from gridmart.sources.inputs import read_landed_files


def ingest_day_files(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Write records matching their file's date to the raw zone; report retained and dropped counts."""
    zones = Store.in_scratch(spark).zones
    intake.land(zones, read_landed_files(spark, data_dir), days)
    return intake.landing_report(zones)


def validate_date_range(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Route each record to the validated zone or the quarantine; report valid and rejected counts."""
    zones = Store.in_scratch(spark).zones
    intake.validate(zones, parse_day_files(read_landed_files(spark, data_dir)), days)
    return intake.validation_report(zones)


def stage_date_range(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Validate all files and flatten them into staged Parquet; report row counts and control totals."""
    zones = Store.in_scratch(spark).zones
    intake.validate(zones, parse_day_files(read_landed_files(spark, data_dir)), days)
    intake.stage(zones, days)
    return intake.staging_report(zones)


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected record and malformed file with its rejection reason, for repair and replay."""
    quarantine = Store.in_scratch(spark).zones.quarantine
    quarantine.replace_days(
        select_rejected_records(
            validate_records(parse_day_files(read_landed_files(spark, data_dir)))
        )
    )
    return quarantine.read()
