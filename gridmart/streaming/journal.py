"""Shared helpers for starting streaming queries and persisting state across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Set
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.functions.keys import grid_bucket
from gridmart.operators.frames import union_all
from gridmart.sources import files
from gridmart.sources.table import Table

# (date, grid bucket): the granularity at which state is read and output is overwritten.
PartitionKey = tuple[date, int]

_PARTITION_COLUMNS = ("period_date", "bucket")


def start(
    stream_df: DataFrame,
    root: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint under ``root``.

    With an ``interval`` such as ``"5 minutes"`` the query keeps polling for new files; without one it stops
    once it has caught up. On restart, Spark replays the unfinished batch with the same rows and batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def is_in_partitions(date_col: str, partitions: Set[PartitionKey]) -> Column:
    """Build a predicate matching rows whose ``date_col`` and ``bucket`` are in ``partitions``."""
    literals = ", ".join(f"'{day}/{bucket}'" for day, bucket in partitions)
    return (
        F.expr(f"concat_ws('/', {date_col}, bucket) IN ({literals})")
        if partitions
        else F.lit(False)
    )


@dataclass(frozen=True)
class PartitionedStateTable:
    """Streaming state for rows with a ``grid_id`` and a ``period_date``, merged incrementally per `PartitionKey`.

    Each partition is double-buffered in two ``side`` directories: a batch reads the previously written one and
    overwrites the other. Replays see the same state wherever the job stopped, and old versions never accumulate.
    """

    spark: SparkSession
    path: str
    schema: str

    def fold(
        self,
        batch_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[set[PartitionKey], DataFrame]:
        """Merge a batch into the existing state. Return the affected partition keys and their full updated state."""
        partitions = set(
            map(
                tuple,
                self.with_bucket(batch_df)
                .select(*_PARTITION_COLUMNS)
                .distinct()
                .collect(),
            )
        )
        previous_sides = self._last_sides(partitions, batch_id - 1)
        side = is_in_partitions(
            "period_date", {key for key in previous_sides if previous_sides[key] == 0}
        ).cast("int")
        merged_df = self.with_bucket(
            merge(union_all([self._read(previous_sides), batch_df]))
        )
        self._table.replace_days(
            merged_df.withColumns({"side": side, "batch": F.lit(batch_id)})
        )
        return partitions, self._read(
            {key: 1 - previous_sides.get(key, 1) for key in partitions}
        )

    def read(self, partitions: Set[PartitionKey], batch_id: int) -> DataFrame:
        """Read the state of the given partitions after the current batch has been merged."""
        return self._read(self._last_sides(partitions, batch_id))

    def publish(
        self,
        table: Table,
        df: DataFrame,
        partitions: Set[PartitionKey],
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``. The table must be partitioned by date and ``bucket``."""
        table.replace_folders(
            self.with_bucket(df), table.folders_of(partitions), clustered=clustered
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column derived from each row's grid."""
        return df.withColumn("bucket", grid_bucket(F.lit(self._buckets)))

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, derived from the cluster size on the first run and persisted for later runs."""
        metadata_path = f"{self.path}/_buckets"
        if not files.exists(self.spark, metadata_path):
            files.create_text(
                self.spark,
                metadata_path,
                str(max(4, self.spark.sparkContext.defaultParallelism // 8)),
            )
        return int(files.read_text(self.spark, metadata_path))

    def _last_sides(
        self, partitions: Set[PartitionKey], batch_id: int
    ) -> dict[PartitionKey, int]:
        """Return the latest ``side`` as of ``batch_id`` for each of the given partitions that has been written."""
        if not (paths := self._table.folders_of(partitions)):
            return {}
        grouped = (
            self._table.read_folders(paths)
            .filter(F.col("batch") <= batch_id)
            .groupBy(*_PARTITION_COLUMNS)
        )
        return {
            (day, bucket): side
            for day, bucket, side in grouped.agg(F.max_by("side", "batch")).collect()
        }

    def _read(self, sides: Mapping[PartitionKey, int]) -> DataFrame:
        paths = self._table.folders_of({(*key, side) for key, side in sides.items()})
        return self._table.read_folders(paths).drop("bucket", "side", "batch")

    @cached_property
    def _table(self) -> Table:
        schema = f"{self.schema}, batch bigint, period_date date, bucket int, side int"
        return Table(self.spark, self.path, schema, (*_PARTITION_COLUMNS, "side"))
