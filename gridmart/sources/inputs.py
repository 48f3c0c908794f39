"""Readers for upstream data: Parquet tables in a single directory, and daily JSON files."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.domain import ALL_DAYS, DATASETS, Dataset, DateRange
from gridmart.sources import files, schemas
from gridmart.sources.table import create_empty_df

# Below this many stored bytes per core, a scan has too few splits to keep every core busy.
_BYTES_PER_CORE = 32 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Read the raw table of each dataset."""
    return {
        dataset: read_table(spark, data_dir, dataset.raw_table) for dataset in datasets
    }


def raw_locations(data_dir: str) -> dict[Dataset, str]:
    """Return the path of each table read by `read_raw_tables`."""
    return {dataset: f"{data_dir}/{dataset.raw_table}.parquet" for dataset in DATASETS}


def read_staged_tables(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Read the staged table of each dataset."""
    return {
        dataset: read_table(spark, data_dir, dataset.staged_table)
        for dataset in datasets
    }


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landed daily files."""
    return _repartition_if_small(read_table(spark, data_dir, "landed_files"), data_dir)


def stream_landed_files(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the table of landed daily files as a stream."""
    return _repartition_if_small(
        stream_table(spark, data_dir, "landed_files", batch_bytes), data_dir
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of about ``batch_bytes``.

    The default size gives each core a few splits, so a large backlog is processed over several micro-batches.
    """
    batch_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * 16 * _BYTES_PER_CORE
    )
    reader = spark.readStream.schema(schemas.INPUT_TABLES[table_name])
    # A literal source path must be a directory, whereas a glob can also match a single file.
    pattern = f"{files.escape_glob(data_dir)}/{{{table_name}.parquet}}"
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def read_day_files(
    spark: SparkSession,
    root: str,
    days: DateRange = ALL_DAYS,
    grid_id: int | None = None,
) -> DataFrame:
    """Read the JSON files at ``<root>/<grid id>/<dataset>/<yyyy-MM-dd>.json`` as a table of landed files.

    Pass ``grid_id`` if ``root`` is a single grid's directory, without the grid level. Files outside ``days``
    are listed but not opened. Zero-byte files get an empty ``body`` and a null ``fetched_at``.
    """
    dataset_names = ",".join(dataset.name for dataset in DATASETS)
    dir_glob = f"{files.escape_glob(root)}/{f'{files.INTEGER_GLOB}/' if grid_id is None else ''}{{{dataset_names}}}"
    is_bounded = days.first is not None and days.last is not None
    date_glob = f"{{{','.join(map(str, days.days()))}}}" if is_bounded else "????-??-??"
    if not files.matches_any(spark, dir_glob):
        return create_empty_df(spark, StructType.fromDDL(schemas.LANDED_FILES))

    files_df = _read_whole_files(spark, dir_glob, f"{date_glob}.json")
    path_parts = F.split("place", "/")
    grid_id_col = F.element_at(path_parts, -3) if grid_id is None else F.lit(grid_id)
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    landed_df = files_df.select(
        grid_id_col.cast("bigint").alias("grid_id"),
        F.element_at(path_parts, -2).alias("dataset"),
        F.element_at(path_parts, -1).substr(1, 10).try_cast("date").alias("file_date"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body"),
    ).filter(F.col("file_date").isNotNull() & days.covers("file_date"))
    return landed_df.select(
        F.xxhash64("grid_id", "dataset", "file_date").alias("file_id"), "*"
    )


def _read_whole_files(spark: SparkSession, dir_glob: str, file_glob: str) -> DataFrame:
    """Read files with their last three path segments as ``place``, adding back zero-byte files that the scan skips."""
    scan_df = spark.read.format("binaryFile").load(dir_glob, pathGlobFilter=file_glob)
    listing_df = spark.createDataFrame(
        pa.table({"path": pa.array(scan_df.inputFiles(), pa.string())})
    )
    path_suffix = F.substring_index("path", "/", -3).alias("place")
    empty_files_df = listing_df.select(path_suffix).join(
        scan_df.select(path_suffix), "place", "left_anti"
    )
    return scan_df.select(path_suffix, "modificationTime", "content").unionByName(
        empty_files_df, allowMissingColumns=True
    )


def _repartition_if_small(landed_df: DataFrame, data_dir: str) -> DataFrame:
    """Repartition a small table across all cores, since even a few splits of compressed JSON are expensive to parse.

    A large table already has enough splits, so its file bodies are never shuffled.
    """
    spark = landed_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, f"{data_dir}/landed_files.parquet")
        < cores * _BYTES_PER_CORE
    )
    return landed_df.repartition(cores, "file_id") if is_small else landed_df
