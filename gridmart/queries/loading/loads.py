"""Loads into a copy of the input raw tables, and post-load updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import (
    ALL_DAYS,
    FIRST_RUN_DATE,
    GENERATION,
    INTENSITY,
    REGIONAL,
    DateRange,
)
from gridmart.operators.history import merge_actuals
from gridmart.operators.loading import (
    summarise_load_by_day,
    compute_daily_control_totals,
    plan_load,
)
from gridmart.operators.readings import national_readings
from gridmart.plans import refresh
from gridmart.plans.runs import nightly_load
from gridmart.plans.store import Store
from gridmart.queries import conformed
from gridmart.queries.stores import store_with_raw_tables
from gridmart.sources.inputs import (
    read_landed_files,
    read_raw_tables,
    read_staged_tables,
    read_table,
)


def load_staged_days(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Load the staged files atomically per grid and day; report control totals for the raw tables."""
    raw_tables = store_with_raw_tables(spark, data_dir).raw_tables
    commit = raw_tables.load(read_staged_tables(spark, data_dir), days)
    return compute_daily_control_totals(raw_tables.read(), commit.number)


def daily_ingest_and_load(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Run the nightly load of the previous day's landed files; report control totals for the raw tables."""
    store = store_with_raw_tables(spark, data_dir)
    result = nightly_load(store, read_landed_files(spark, data_dir), run_date)
    return compute_daily_control_totals(store.raw_tables.read(), result.load.number)


def reload_regional_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged days in the regional raw table and return the table with new rows flagged."""
    raw_tables = store_with_raw_tables(spark, data_dir, [REGIONAL]).raw_tables
    commit = raw_tables.load(read_staged_tables(spark, data_dir, [REGIONAL]))
    regional_df = raw_tables.read([REGIONAL])[REGIONAL]
    return regional_df.withColumn("is_new", F.col("load_no") == commit.number).drop(
        "id", "loaded_at", "load_no", "day"
    )


def load_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a load of all staged files and report the commit status and row changes per grid and day."""
    load_log = plan_load(
        read_staged_tables(spark, data_dir), read_raw_tables(spark, data_dir)
    )
    return Store.in_scratch(spark).save(
        "load_day_outcomes", summarise_load_by_day(load_log)
    )


def refresh_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national daily mix mart, then incrementally refresh the days that have staged files."""
    mart = refresh.national_mix_mart(spark, Store.in_scratch(spark).warehouse.root)
    refresh.rebuild_mart(mart, read_table(spark, data_dir, GENERATION.raw_table))
    refresh.refresh_mart(mart, read_table(spark, data_dir, GENERATION.staged_table))
    return mart.read()


def merge_late_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched national readings, filling in or correcting actuals and inserting new half-hour periods."""
    readings = national_readings(conformed.national(spark, data_dir))
    merged_df = merge_actuals(
        readings, read_table(spark, data_dir, INTENSITY.staged_table)
    )
    return Store.in_scratch(spark).save("national_readings", merged_df)
