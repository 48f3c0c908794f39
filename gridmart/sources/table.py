"""Reads and writes tables stored as plain Parquet or JSON files with a declared schema."""

from __future__ import annotations

import re
from collections.abc import Container, Mapping, Sequence, Set
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gridmart.domain import ALL_DAYS
from gridmart.session import run_concurrently
from gridmart.sources import files

_DAY_PARTITION_PATTERN = re.compile(r"=(\d{4}-\d\d-\d\d)$")
# Sized so that a partition holding a third of all rows gets 500,000 rows per salt value.
_ROWS_PER_SALT = 1_500_000

# Scans pack files into tasks by size and file count. When rows take few bytes, only the file count limits task size.
DENSE_FILE_OPTIONS = {"maxRecordsPerFile": "125000"}
# For tables dominated by hexadecimal keys, which Zstandard compresses by half and the default codec not at all.
KEYED_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "maxRecordsPerFile": "250000",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    columns = [
        f"cast(null as {column.dataType.simpleString()}) as `{column.name}`"
        for column in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def day_of_folder(folder: str) -> date | None:
    """Parse the date from a partition directory name such as ``file_date=2026-03-31``, or return None."""
    match = _DAY_PARTITION_PATTERN.search(folder)
    return date.fromisoformat(match[1]) if match else None


def cluster_by(
    df: DataFrame, partition_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Rebalance for a partitioned write, coalescing small partitions and splitting large ones across tasks.

    Adaptive query execution splits by compressed size only, so each partition is also salted with a row hash.
    Each salt value produces a file, so the salt count is capped by cluster size and by ``n_rows``, if known.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_salts = (
        cores // 8 if n_rows is None else min(cores // 2, -(-n_rows // _ROWS_PER_SALT))
    )
    if not partition_cols or n_salts <= 1:
        return df.hint("rebalance", *partition_cols)
    salted_df = df.withColumn("lane", F.pmod(F.xxhash64(*df.columns), F.lit(n_salts)))
    return salted_df.hint("rebalance", *partition_cols, "lane").drop("lane")


@dataclass(frozen=True)
class Table:
    """Reads and writes one table.

    ``partition_by`` lists the partition columns, one of which is a date. ``order_by`` sets the sort order
    across and within files. ``file_names`` maps column names to their stored names where they differ, and
    ``write_options`` are passed to the writer.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    format: str = "parquet"
    file_names: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path)

    def partitions(
        self, days: Container[date], **partition_filters: object
    ) -> list[str]:
        """List the partition paths for ``days`` that match the filters on the other partition columns."""
        if not days:
            return []
        if isinstance(days, Set):
            date_col = next(
                name
                for name in self.partition_by
                if self._columns[name].dataType == DateType()
            )
            partition_filters[date_col] = f"{{{','.join(map(str, days))}}}"
        pattern = "/".join(
            f"{name}={partition_filters.get(name, '*')}" for name in self.partition_by
        )
        paths = files.find(self.spark, self.path, pattern)
        return [path for path in paths if (day := self._day_of(path)) and day in days]

    def folders_of(self, partition_keys: Set[tuple]) -> list[str]:
        """List the paths whose leading partition values match one of the keys. Each key must start with the date."""
        prefixes = {
            tuple(f"{name}={value}" for name, value in zip(self.partition_by, key))
            for key in partition_keys
        }
        prefix_len = max(map(len, prefixes), default=0)
        depth = len(self.partition_by)
        candidate_paths = self.partitions({key[0] for key in partition_keys})
        return [
            path
            for path in candidate_paths
            if tuple(path.split("/")[-depth:][:prefix_len]) in prefixes
        ]

    def days(self, **partition_filters: object) -> set[date]:
        """Return the dates that have a partition matching the filters."""
        return {
            self._day_of(path)
            for path in self.partitions(ALL_DAYS, **partition_filters)
        }

    def read(self, days: Container[date] = ALL_DAYS) -> DataFrame:
        """Read the given days without listing files in other partitions. Days with no files are skipped."""
        if days == ALL_DAYS:
            return self.read_folders([self.path] if self.exists() else [])
        return self.read_folders(self.partitions(days))

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not paths:
            return create_empty_df(self.spark, self._columns)
        reader = self.spark.read.format(self.format).schema(self._file_columns)
        stored_df = reader.options(basePath=self.path, mode="FAILFAST").load(paths)
        return stored_df.select(
            *(f"`{name}`" for name in self._file_columns.names)
        ).toDF(*self._columns.names)

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the whole table. A partitioned table keeps its old files until all new ones are written."""
        if self.partition_by and self.exists():
            self.replace_days(df, covering=ALL_DAYS, clustered=clustered)
        else:
            self._writer(df, clustered).mode("overwrite").save(self.path)

    def replace_days(
        self, df: DataFrame, covering: Container[date] = (), *, clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself be read from this table.

        Dynamic partition overwrite skips partitions that receive no rows. To avoid leaving stale data,
        any such partitions for the days in ``covering`` are truncated.
        """
        self.replace_folders(df, self.partitions(covering), clustered=clustered)

    def replace_folders(
        self, df: DataFrame, covering: Sequence[str], *, clustered: bool = False
    ) -> None:
        """Overwrite partitions like `replace_days`, with ``covering`` given as partition paths."""
        # Every write generates new file names, so a partition was overwritten if one of its old files is gone.
        sentinel_files = {
            path: files.find(self.spark, path, "part-*", last=1) for path in covering
        }
        self._writer(df, clustered).mode("overwrite").save(
            self.path, partitionOverwriteMode="dynamic"
        )
        stale_paths = [
            path
            for path, old in sentinel_files.items()
            if old and files.exists(self.spark, old[0])
        ]
        run_concurrently(
            self.spark, [partial(self._write_empty, path) for path in stale_paths]
        )

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to the table."""
        self._writer(df, clustered).mode("append").save(self.path)

    def switch_to(self, staging_path: str, backup_path: str) -> None:
        """Swap in ``staging_path`` as the table. Old files move to ``backup_path`` and are restored on failure."""
        table_existed = self.exists()
        if table_existed:
            files.rename(self.spark, self.path, backup_path)
        try:
            files.rename(self.spark, staging_path, self.path)
        except BaseException:
            if table_existed:
                files.rename(self.spark, backup_path, self.path)
            raise

    @cached_property
    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @cached_property
    def _file_columns(self) -> StructType:
        names = self.file_names
        return StructType(
            [
                StructField(names.get(col.name, col.name), col.dataType)
                for col in self._columns
            ]
        )

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        """Build a writer for the stored schema, repartitioning ``df`` first unless it is already ``clustered``."""
        if not clustered and self.order_by:
            df = df.repartitionByRange(*self.order_by).sortWithinPartitions(
                *self.order_by
            )
        elif not clustered:
            df = cluster_by(df, self.partition_by)
        cast_exprs = [
            f"cast(`{name}` as {column.dataType.simpleString()}) as `{column.name}`"
            for name, column in zip(self._columns.names, self._file_columns)
        ]
        writer = (
            df.selectExpr(*cast_exprs)
            .write.format(self.format)
            .options(**self.write_options)
        )
        return writer.partitionBy(*self.partition_by)

    def _day_of(self, folder: str) -> date | None:
        segments = folder.split("/")[-len(self.partition_by) :]
        return next(filter(None, map(day_of_folder, segments)), None)

    def _write_empty(self, folder: str) -> None:
        empty_df = create_empty_df(self.spark, self._file_columns).drop(
            *self.partition_by
        )
        empty_df.write.format(self.format).mode("overwrite").save(folder)
