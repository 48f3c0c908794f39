"""Readers for staged Parquet files that another tool wrote with inferred types.

pandas stores an integer column as doubles in any file where it contains a null. Spark cannot read such files
in one scan, even with an explicit schema. Executors therefore group the files by the schema in their footers,
and each group is scanned separately and cast to the declared schema.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from gridmart.domain import ALL_DAYS, Dataset, DateRange
from gridmart.functions.numbers import nan_to_null
from gridmart.operators.frames import union_all
from gridmart.sources import files, schemas, small_files
from gridmart.sources.table import Table, day_of_folder, create_empty_df

logger = logging.getLogger(__name__)

_DAY_FILE_GLOB = "????-??-??.parquet"


class StagedFiles(NamedTuple):
    """A file listing (``grid_id, file_date``, including files with no rows) and the rows with their ``row_index``."""

    files: DataFrame
    rows: DataFrame


def read_staged_files(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    days: DateRange = ALL_DAYS,
    grid_id: int | None = None,
) -> DataFrame:
    """Read ``<path>/file_date=<day>/`` and ``<path>/<day>.parquet`` into the dataset's staged schema.

    ``grid_id`` is required for files without that column and acts as a filter otherwise. Days without
    files are skipped with a warning, and files outside ``days`` are not opened.
    """
    declared_schema = StructType.fromDDL(schemas.STAGED[dataset])
    partition_dirs = Table(spark, path, declared_schema, ("file_date",)).partitions(
        days
    )
    paths = [
        files.escape_glob(input_path)
        for input_path in partition_dirs + files.find(spark, path, _DAY_FILE_GLOB)
    ]
    grid_id_col = None if grid_id is None else F.lit(grid_id)
    df, file_dates = _read(_list_files(spark, paths, "*", days), dataset, grid_id_col)
    if missing_dates := days.lacking(file_dates):
        logger.warning(
            "No staged %s files in %s for %s", dataset.name, path, missing_dates
        )
    return (df if grid_id is None else df.where(F.col("grid_id") == grid_id)).drop(
        "row_index"
    )


def read_grid_folders(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    days: DateRange = ALL_DAYS,
    grid_id: int | None = None,
) -> StagedFiles:
    """Read ``<root>/<grid id>/<dataset>/<day>.parquet``. If ``grid_id`` is given, ``root`` is that grid's directory."""
    if grid_id is None and (uri := files.arrow_uri(spark, root)):
        listing_df = small_files.list_day_files(spark, uri, dataset, days)
        return StagedFiles(
            listing_df.drop("path"),
            small_files.read_listed_files(listing_df, uri, dataset),
        )
    pattern = f"{files.escape_glob(root)}/{f'{files.INTEGER_GLOB}/' if grid_id is None else ''}{dataset.name}"
    grid_id_col = (
        F.element_at(F.split("uri", "/"), -3) if grid_id is None else F.lit(grid_id)
    ).cast("bigint")
    listing_df = _list_files(
        spark,
        [pattern] if files.matches_any(spark, pattern) else [],
        _DAY_FILE_GLOB,
        days,
    )
    df, _ = _read(listing_df, dataset, grid_id_col)
    return StagedFiles(listing_df.select(grid_id_col.alias("grid_id"), "file_date"), df)


def _list_files(
    spark: SparkSession, paths: list[str], file_glob: str, days: DateRange
) -> DataFrame:
    """Return ``uri, file_date, content`` per file. Files are opened only if ``content`` is selected."""
    if not paths:
        return create_empty_df(
            spark, StructType.fromDDL("uri string, file_date date, content binary")
        )
    files_df = spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    listing_df = files_df.select(
        F.col("_metadata.file_path").alias("uri"), "content"
    ).withColumn("file_date", _extract_date_from_uri())
    return listing_df.where(F.col("file_date").isNotNull() & days.covers("file_date"))


def _read(
    listing_df: DataFrame, dataset: Dataset, grid_id_col: Column | None
) -> tuple[DataFrame, set[date]]:
    """Read the listed files and return their rows and the set of file dates."""
    spark = listing_df.sparkSession
    schema_groups = _group_by_folder_and_schema(
        listing_df.withColumn("tail", F.lit(None).cast("binary"))
    )
    if any(group.columns is None for group in schema_groups):
        schema_groups = _group_by_folder_and_schema(
            listing_df.withColumn("tail", _footer_of_content())
        )
    file_dates = {day for group in schema_groups for day in group.days}

    # A directory of daily files may also contain dates outside the requested range.
    day_files_glob = f"{{{','.join(map(str, file_dates))}}}.parquet"
    paths_by_scan = defaultdict(list)
    for group in schema_groups:
        group_paths = (
            [f"{group.folder}/{name}" for name in group.names]
            if group.names
            else [group.folder]
        )
        paths_by_scan[
            group.columns, "*" if day_of_folder(group.folder) else day_files_glob
        ] += group_paths

    declared_schema = StructType.fromDDL(schemas.STAGED[dataset])
    scans = [create_empty_df(spark, declared_schema).withColumn("row_index", F.lit(0))]
    for (_, file_glob), paths in paths_by_scan.items():
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=file_glob)
        source_df = reader.parquet(
            *(files.escape_glob(unquote(path)) for path in paths)
        )
        scans.append(_cast_to_declared_schema(source_df, declared_schema, grid_id_col))
    return union_all(scans), file_dates


def _cast_to_declared_schema(
    source_df: DataFrame, declared_schema: StructType, grid_id_col: Column | None
) -> DataFrame:
    df = source_df.select(
        "*", F.col("_metadata.file_path").alias("uri"), "_metadata.row_index"
    )
    if "grid_id" not in source_df.columns:
        if grid_id_col is None:
            raise ValueError(
                "The staged files have no column grid_id, so their grid must be given"
            )
        df = df.withColumn("grid_id", grid_id_col)
    df = df.withColumn("file_date", _extract_date_from_uri())

    def cast_column(field: StructField) -> Column:
        source_name = schemas.STAGED_FILE_COLUMN_NAMES.get(field.name, field.name)
        value = F.col(f"`{source_name}`")
        if isinstance(field.dataType, IntegralType) and isinstance(
            df.schema[source_name].dataType, FractionalType
        ):
            value = nan_to_null(value)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_column, declared_schema), "row_index")


def _extract_date_from_uri() -> Column:
    return F.regexp_extract("uri", r"(\d{4}-\d\d-\d\d)(/[^/]+|\.parquet)$", 1).try_cast(
        "date"
    )


def _footer_of_content() -> Column:
    # A Parquet file ends with its footer, the 4-byte little-endian footer length and the magic bytes "PAR1".
    length_bytes = F.concat(
        *(F.substring("content", position, 1) for position in (-5, -6, -7, -8))
    )
    tail_length = F.conv(F.hex(length_bytes), 16, 10).cast("int") + 8
    return F.col("content").substr(-tail_length, tail_length)


def _group_by_folder_and_schema(listing_df: DataFrame) -> list[Row]:
    """Group files by directory and schema, returning ``columns``, ``days`` and (if schemas are mixed) file ``names``.

    If ``tail`` is null, executors read only the footer from storage. ``columns`` is null if PyArrow cannot open the
    file system, in which case the caller must read the footers with Spark and supply them in ``tail``.
    """

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def resolve_filesystem(directory: str) -> tuple[FileSystem | None, str]:
            try:
                return FileSystem.from_uri(directory)
            except (pa.ArrowException, OSError):
                return None, directory

        def read_file_schema(
            directory: str, file_name: str, footer: bytes | None
        ) -> str | None:
            fs, path = (None, "") if footer else resolve_filesystem(directory)
            if not footer and not fs:
                return None
            with (
                pa.BufferReader(footer)
                if footer
                else fs.open_input_file(f"{path}/{unquote(file_name)}")
            ) as file:
                return ", ".join(
                    f"{field.name} {field.type}" for field in pq.read_schema(file)
                )

        for batch in batches:
            file_schemas = map(
                read_file_schema,
                *(batch[name].to_pylist() for name in ("folder", "name", "tail")),
            )
            yield batch.drop_columns(["tail"]).append_column(
                "columns", pa.array(file_schemas, pa.string())
            )

    directory = F.regexp_replace("uri", "/[^/]+$", "")
    file_name = F.substring_index("uri", "/", -1)
    files_df = listing_df.select(
        directory.alias("folder"), file_name.alias("name"), "file_date", "tail"
    )
    schemas_df = files_df.mapInArrow(
        read_schemas, "folder string, name string, file_date date, columns string"
    )
    groups_df = schemas_df.groupBy("folder", "columns").agg(
        F.collect_set("file_date").alias("days"), F.collect_list("name").alias("names")
    )
    has_mixed_schemas = F.count("*").over(Window.partitionBy("folder")) > 1
    return groups_df.withColumn(
        "names", F.when(has_mixed_schemas, F.col("names"))
    ).collect()
