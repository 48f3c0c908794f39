"""Rebuilds the raw tables from the raw zone without refetching from the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.domain import ALL_DAYS, DATASETS, DateRange
from gridmart.operators.flatten import flatten
from gridmart.operators.frames import union_all
from gridmart.operators.loading import control_total_aggs
from gridmart.operators.subsets import FILE_KEY
from gridmart.operators.validation import validate_records, select_valid_records
from gridmart.plans.intake import raw_day_files
from gridmart.plans.load import LoadCommit, RawTables
from gridmart.sources.schemas import FILE_COLUMNS
from gridmart.sources.scratch import Scratch
from gridmart.sources.zones import Zones


def replay(
    zones: Zones, raw_tables: RawTables, days: DateRange = ALL_DAYS
) -> LoadCommit:
    """Reload each raw zone file with a valid record, replacing the rows for its grid and day. No zone is modified."""
    with Scratch(zones.spark) as scratch:
        valid_df = scratch.keep(
            validate_records(raw_day_files(zones, days)).filter("is_valid"),
            partition_by=["dataset"],
        )
        staged = {
            dataset: flatten(select_valid_records(valid_df, dataset), dataset)
            for dataset in DATASETS
        }
        return raw_tables.load(
            staged, days, listed_files=valid_df.select(*FILE_COLUMNS)
        )


def zone_holdings(zones: Zones, days: DateRange = ALL_DAYS) -> DataFrame:
    """Count each raw zone file's retained records and their rows in the downstream zones and the quarantine."""
    files = zones.raw.read(days)
    record_keys = files.select("file_id", F.explode("kept").alias("record_pos"))
    dfs_by_metric = {
        "raw_records": [record_keys],
        "validated_records": [
            zones.validated(dataset).read(days) for dataset in DATASETS
        ],
        "quarantined_records": [
            zones.quarantine.read(days).join(
                record_keys, record_keys.columns, "left_semi"
            )
        ],
        "staged_rows": [zones.staged(dataset).read(days) for dataset in DATASETS],
    }
    tagged_df = union_all(
        df.select("file_id", F.lit(1).alias(name))
        for name, dfs in dfs_by_metric.items()
        for df in dfs
    )
    counts = tagged_df.groupBy("file_id").agg(
        *(F.count(name).alias(name) for name in dfs_by_metric)
    )
    return (
        files.select(*FILE_COLUMNS)
        .join(counts, "file_id", "left")
        .fillna(0, list(dfs_by_metric))
    )


def with_loaded_totals(
    files: DataFrame, raw_tables: RawTables, count_column: str
) -> DataFrame:
    """Add the raw table row count and control totals for each file's grid, dataset and day."""
    raw_df = union_all(
        df.withColumns({"dataset": F.lit(dataset.name), "file_date": F.col("day")})
        for dataset, df in raw_tables.read().items()
    )
    totals = raw_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias(count_column),
        *control_total_aggs(raw_df, "forecast", "perc"),
    )
    joined_df = files.join(totals, FILE_KEY, "left").fillna(0, [count_column])
    return joined_df.select(*files.columns, count_column, "forecast_sum", "perc_sum")
