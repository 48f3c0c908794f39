"""Planning and running backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import ALL_DAYS, DEFAULT_BACKFILL, DateRange
from gridmart.operators.backfill import (
    find_unloaded_ranges,
    split_requests_into_windows,
    select_requested_files,
)
from gridmart.operators.frames import join_lookup
from gridmart.plans import intake, replay
from gridmart.plans.backfill import backfill
from gridmart.plans.store import Store
from gridmart.queries import conformed
from gridmart.queries.stores import store_with_raw_tables
from gridmart.sources.inputs import read_landed_files, read_table
from gridmart.sources.scratch import Scratch


def backfill_history(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_BACKFILL
) -> DataFrame:
    """Backfill a date range of landed files in 14-day windows; report what each window replaced."""
    return backfill(
        store_with_raw_tables(spark, data_dir), read_landed_files(spark, data_dir), days
    )


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into 14-day windows."""
    return split_requests_into_windows(read_table(spark, data_dir, "backfill_requests"))


def backfill_outstanding_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each grid's requested date ranges that are not yet fully loaded."""
    return find_unloaded_ranges(
        read_table(spark, data_dir, "backfill_requests"),
        conformed.national(spark, data_dir),
    )


def replay_raw_zone(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Ingest on-time files, then files requested by backfills, and rebuild the raw tables from the raw zone.

    For each file, report the run that last landed it, its record counts per zone, and the totals the replay loaded.
    """
    store = Store.in_scratch(spark)
    landed_files = read_landed_files(spark, data_dir)
    with Scratch(spark) as scratch:
        requested_files = scratch.keep(
            select_requested_files(
                landed_files, read_table(spark, data_dir, "backfill_requests")
            )
        )
        on_time_files = landed_files.filter(
            F.col("fetched_at").cast("date") <= F.date_add("file_date", 1)
        )
        for files in (
            on_time_files,
            join_lookup(landed_files, requested_files, ["file_id"], "left_semi"),
        ):
            intake.take_in(store.zones, files, ALL_DAYS, scratch)

        zone_counts = replay.zone_holdings(store.zones, days)
        tagged_counts = zone_counts.join(
            requested_files.withColumn("landed_by", F.lit("backfill")),
            "file_id",
            "left",
        )
        columns = [
            *zone_counts.columns[:4],
            F.coalesce("landed_by", F.lit("nightly")).alias("landed_by"),
            *zone_counts.columns[4:],
        ]
        pre_replay_counts = store.save("zone_holdings", tagged_counts.select(*columns))
    replay.replay(store.zones, store.raw_tables, days)
    return replay.with_loaded_totals(
        pre_replay_counts, store.raw_tables, "rows_replayed"
    )
