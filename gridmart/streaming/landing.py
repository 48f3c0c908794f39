"""Validates, flattens and loads daily files as they land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.domain import DATASETS
from gridmart.functions.periods import is_stray
from gridmart.operators.flatten import flatten
from gridmart.operators.landing import parse_day_files, select_rejected_records
from gridmart.operators.subsets import FILE_KEY
from gridmart.operators.validation import (
    aggregate_by_file,
    validate_records,
    select_valid_records,
)
from gridmart.plans.load import RawTables, IdempotencyToken
from gridmart.plans.replay import with_loaded_totals
from gridmart.session import run_concurrently
from gridmart.sources import schemas
from gridmart.sources.scratch import Scratch
from gridmart.sources.table import Table
from gridmart.streaming.journal import start

_DAY_BATCH_PARTITIONING = ("file_date", "batch")


@dataclass(frozen=True)
class LandingStream:
    """Loads each arriving file into the raw tables exactly once, using the same rules as the nightly load.

    Each micro-batch is committed as one load, keyed by query ID and batch ID, so replays are idempotent.
    A re-fetched file overwrites the data for its day.
    """

    raw_tables: RawTables
    root: str

    @property
    def quarantine(self) -> Table:
        """Rejected records and unreadable files, with the rejection reason."""
        schema = f"{schemas.REJECTS}, batch bigint"
        return Table(
            self.raw_tables.spark,
            f"{self.root}/quarantine",
            schema,
            _DAY_BATCH_PARTITIONING,
        )

    @property
    def files(self) -> Table:
        """Audit table with one row per received file."""
        schema = f"{schemas.FILE_FIELDS}, is_readable boolean, rejected_records bigint, stray_records bigint, batch bigint"
        return Table(
            self.raw_tables.spark, f"{self.root}/files", schema, _DAY_BATCH_PARTITIONING
        )

    def start(
        self, landed_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of fetched files, resuming from the checkpoint."""
        return start(
            validate_records(parse_day_files(landed_files)),
            self.root,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, validated_df: DataFrame, batch_id: int) -> None:
        """Materialise the validation results once, then write the quarantine, audit and raw tables concurrently."""
        spark = self.raw_tables.spark
        token = (
            f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
            str(batch_id),
        )
        with Scratch(spark) as scratch:
            validated_df = scratch.keep(validated_df)
            batch_cols = {"batch": F.lit(batch_id)}
            file_stats = aggregate_by_file(
                validated_df,
                F.count_if((F.col("record_pos") >= 0) & ~F.col("is_valid")).alias(
                    "rejected_records"
                ),
                F.count_if(F.col("is_valid") & is_stray()).alias("stray_records"),
            )
            run_concurrently(
                spark,
                [
                    lambda: self.quarantine.replace_days(
                        select_rejected_records(validated_df).withColumns(batch_cols)
                    ),
                    lambda: self.files.replace_days(file_stats.withColumns(batch_cols)),
                    lambda: self._load_once(
                        validated_df.filter(F.col("is_valid") & ~is_stray()), token
                    ),
                ],
            )

    def report(self) -> DataFrame:
        """Return the latest file's validation results and the loaded row count per grid, dataset and day."""
        metrics = ("is_readable", "rejected_records", "stray_records")
        files = (
            self.files.read()
            .groupBy(*FILE_KEY)
            .agg(*(F.max_by(name, "batch").alias(name) for name in metrics))
        )
        return with_loaded_totals(files, self.raw_tables, "rows_loaded")

    def _load_once(self, valid_df: DataFrame, token: IdempotencyToken) -> None:
        if not self.raw_tables.find(token):
            staged_dfs = {
                dataset: flatten(select_valid_records(valid_df, dataset), dataset)
                for dataset in DATASETS
            }
            listed_files = valid_df.select(*schemas.FILE_COLUMNS)
            self.raw_tables.load(
                staged_dfs, listed_files=listed_files, token=token, warn_of_gaps=False
            )
