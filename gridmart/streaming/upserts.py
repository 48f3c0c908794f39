"""Streaming upserts that keep the most recently loaded version of each reading, regardless of arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.domain import INTENSITY, REGIONAL
from gridmart.operators.conform import conform, filter_valid_periods
from gridmart.operators.marts import intensity_aggs
from gridmart.operators.readings import (
    NATIONAL_READING_KEY,
    READING_KEY,
    get_latest_records,
    with_period_date,
)
from gridmart.sources.table import Table
from gridmart.streaming.journal import PartitionedStateTable, start

_MIX_ROW_SCHEMA = (
    "grid_id bigint, region_id bigint, period_from timestamp_ntz, fuel_type string, source_id bigint, "
    "fuel_percentage float, version_count bigint"
)


@dataclass(frozen=True)
class DailyIntensityStream:
    """Maintains daily national intensity aggregates using the latest revision of each half-hour period."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        """The output table, with one row per grid and day."""
        schema = (
            "grid_id bigint, period_date date, periods_count bigint, avg_forecast_intensity double, "
            "avg_actual_intensity double, min_actual_intensity int, max_actual_intensity int, "
            "actual_completeness_pct double, bucket int"
        )
        return Table(
            self.spark,
            f"{self.root}/daily_intensity",
            schema,
            ("period_date", "bucket"),
        )

    def start(
        self, raw_national: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw national rows, resuming from the checkpoint."""
        return start(
            filter_valid_periods(conform(raw_national, INTENSITY)),
            self.root,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch into the state and recompute the aggregates for the affected partitions."""
        schema = "id bigint, grid_id bigint, period_from timestamp_ntz, forecast_intensity int, actual_intensity int"
        state = PartitionedStateTable(self.spark, f"{self.root}/journal", schema)
        partitions, readings = state.fold(batch_df, batch_id, self._last_revisions)
        state.publish(
            self.table,
            readings.groupBy("grid_id", "period_date").agg(*intensity_aggs()),
            partitions,
        )

    @staticmethod
    def _last_revisions(df: DataFrame) -> DataFrame:
        return with_period_date(
            get_latest_records(
                df, NATIONAL_READING_KEY, "forecast_intensity", "actual_intensity"
            )
        )


@dataclass(frozen=True)
class RegionalMixStream:
    """Deduplicates by period, region and fuel, keeping the row with the highest ID and a version count."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        """The upserted rows, partitioned by date and grid bucket."""
        schema = f"{_MIX_ROW_SCHEMA}, period_date date, bucket int"
        return Table(
            self.spark, f"{self.root}/regional_mix", schema, ("period_date", "bucket")
        )

    def start(
        self, raw_regional: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw regional rows, resuming from the checkpoint."""
        return start(
            filter_valid_periods(conform(raw_regional, REGIONAL)),
            self.root,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch into the state and overwrite the affected output partitions."""
        state = PartitionedStateTable(
            self.spark, f"{self.root}/journal", _MIX_ROW_SCHEMA
        )
        versions = batch_df.withColumns(
            {"source_id": F.col("id"), "version_count": F.lit(1)}
        )
        partitions, merged_df = state.fold(versions, batch_id, self._last_versions)
        state.publish(self.table, merged_df, partitions, clustered=True)

    @staticmethod
    def _last_versions(versions: DataFrame) -> DataFrame:
        merged_df = versions.groupBy(*READING_KEY, "fuel_type").agg(
            F.max("source_id").alias("source_id"),
            F.max_by("fuel_percentage", "source_id").alias("fuel_percentage"),
            F.sum("version_count").alias("version_count"),
        )
        return with_period_date(merged_df)
