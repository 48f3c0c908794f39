"""Raises one alert per episode of sustained large errors in the national forecast."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.analytics.errors import get_valid_forecast_errors
from gridmart.domain import CLOSE_ERROR, INTENSITY, MINUTES_PER_DAY, PERIOD_MINUTES
from gridmart.functions.periods import from_epoch_minute
from gridmart.operators.conform import conform, filter_valid_periods
from gridmart.operators.readings import NATIONAL_READING_KEY, with_period_date
from gridmart.operators.sequences import find_runs
from gridmart.sources.scratch import Scratch
from gridmart.sources.table import Table
from gridmart.streaming.journal import (
    PartitionKey,
    PartitionedStateTable,
    is_in_partitions,
    start,
)


@dataclass(frozen=True)
class MissAlertStream:
    """Sessionises forecast misses into episodes and maintains a table of alerts.

    A miss is a half-hour period whose absolute error exceeds ``CLOSE_ERROR``; later revisions do not retract it.
    An episode is emitted once it has ``min_periods`` misses, and updated when later misses extend or merge it.
    """

    spark: SparkSession
    root: str
    max_gap_minutes: int = 60
    min_periods: int = 3

    @property
    def table(self) -> Table:
        """The alerts table, partitioned by episode start date and grid bucket."""
        schema = (
            "grid_id bigint, episode_from timestamp_ntz, episode_to timestamp_ntz, missed_periods bigint, "
            "worst_error int, episode_date date, bucket int"
        )
        return Table(
            self.spark, f"{self.root}/alerts", schema, ("episode_date", "bucket")
        )

    def start(
        self, raw_national: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw national rows, resuming from the checkpoint."""
        errors = get_valid_forecast_errors(
            filter_valid_periods(conform(raw_national, INTENSITY))
        ).withColumn("worst_error", F.abs("error"))
        return start(
            errors.filter(F.col("worst_error") > CLOSE_ERROR),
            self.root,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, misses: DataFrame, batch_id: int) -> None:
        """Recompute alerts starting within ``window_days`` of a new miss, reading state over twice that window.

        The result is exact if every episode found is shorter than the window. Buckets with a longer episode
        are reprocessed with the window doubled.
        """
        schema = "grid_id bigint, period_from timestamp_ntz, worst_error int"
        state = PartitionedStateTable(self.spark, f"{self.root}/journal", schema)
        partitions, _ = state.fold(misses, batch_id, _max_error_per_period)
        with Scratch(self.spark) as scratch:
            window_days = 2
            while partitions:
                nearby_misses = state.read(
                    _get_neighbouring_partitions(partitions, 2 * window_days), batch_id
                )
                episodes = scratch.keep(
                    state.with_bucket(self._episodes(nearby_misses))
                )
                span_minutes = (
                    F.col("last_minute") - F.col("first_minute") + self.max_gap_minutes
                )
                retry_df = (
                    episodes.filter(span_minutes >= window_days * MINUTES_PER_DAY)
                    .select("bucket")
                    .distinct()
                )
                retry_buckets = {bucket for (bucket,) in retry_df.collect()}
                if affected := _get_neighbouring_partitions(
                    {key for key in partitions if key[1] not in retry_buckets},
                    window_days,
                ):
                    alerts = state.with_bucket(self._alerts(episodes)).filter(
                        is_in_partitions("episode_date", affected)
                    )
                    state.publish(self.table, alerts, affected)
                partitions, window_days = {
                    key for key in partitions if key[1] in retry_buckets
                }, 2 * window_days

    def _episodes(self, misses: DataFrame) -> DataFrame:
        return find_runs(
            _max_error_per_period(misses),
            ["grid_id"],
            continues=lambda gap_minutes: gap_minutes <= self.max_gap_minutes,
            peaks=["worst_error"],
        )

    def _alerts(self, episodes: DataFrame) -> DataFrame:
        return episodes.filter(F.col("periods") >= self.min_periods).select(
            "grid_id",
            from_epoch_minute("first_minute").alias("episode_from"),
            from_epoch_minute(F.col("last_minute") + PERIOD_MINUTES).alias(
                "episode_to"
            ),
            F.col("periods").alias("missed_periods"),
            "worst_error",
            from_epoch_minute("first_minute").cast("date").alias("episode_date"),
        )


def _max_error_per_period(misses: DataFrame) -> DataFrame:
    return with_period_date(
        misses.groupBy(*NATIONAL_READING_KEY).agg(
            F.max("worst_error").alias("worst_error")
        )
    )


def _get_neighbouring_partitions(
    keys: set[PartitionKey], n_days: int
) -> set[PartitionKey]:
    nearby = {
        (day.toordinal() + offset, bucket)
        for day, bucket in keys
        for offset in range(-n_days, n_days + 1)
    }
    return {
        (date.fromordinal(ordinal), bucket)
        for ordinal, bucket in nearby
        if 1 <= ordinal <= date.max.toordinal()
    }
