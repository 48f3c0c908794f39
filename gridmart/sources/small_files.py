"""Executor-side listing and reading of daily files for many grids.

Each grid, dataset and day has one file of a few kilobytes. A Spark scan would hold every file status on the driver
and spend far longer opening files than reading them. Here the driver lists only the grid directories.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.domain import Dataset, DateRange
from gridmart.sources import schemas

_GRIDS_PER_TASK = 500
# Files are read in chunks, which are concatenated and cast in larger batches.
_CHUNK_ROWS = 2_048
_BATCH_ROWS = 32_768


def list_day_files(
    spark: SparkSession, uri: str, dataset: Dataset, days: DateRange
) -> DataFrame:
    """Return ``grid_id, file_date, path`` per ``<uri>/<grid id>/<dataset>/<day>.parquet``, skipping zero-byte files."""
    fs, root = FileSystem.from_uri(uri)
    entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
    grid_dirs = sorted(
        entry.base_name
        for entry in entries
        if not entry.is_file and re.match("[-0-9]", entry.base_name)
    )
    dataset_dir = dataset.name

    def list_grid_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid_dir in (
            name for batch in batches for name in batch["grid"].to_pylist()
        ):
            file_infos = fs.get_file_info(
                FileSelector(f"{root}/{grid_dir}/{dataset_dir}", allow_not_found=True)
            )
            if paths := [
                entry.path for entry in file_infos if entry.is_file and entry.size
            ]:
                yield pa.record_batch({"grid": [grid_dir] * len(paths), "path": paths})

    n_tasks = max(
        1,
        min(len(grid_dirs), spark.sparkContext.defaultParallelism),
        len(grid_dirs) // _GRIDS_PER_TASK,
    )
    grids_df = spark.createDataFrame(
        pa.table({"grid": pa.array(grid_dirs, pa.string())})
    ).repartition(n_tasks, "grid")
    file_date = F.regexp_extract("path", r"/(\d{4}-\d\d-\d\d)\.parquet$", 1).try_cast(
        "date"
    )
    listing_df = grids_df.mapInArrow(
        list_grid_files, "grid string, path string"
    ).withColumn("file_date", file_date)
    in_range_df = listing_df.where(
        F.col("file_date").isNotNull() & days.covers("file_date")
    )
    return in_range_df.select(
        F.col("grid").cast("bigint").alias("grid_id"), "file_date", "path"
    )


def read_listed_files(listing_df: DataFrame, uri: str, dataset: Dataset) -> DataFrame:
    """Read the listed files, cast their varying numeric types to the dataset's staged schema and add ``row_index``."""
    fs, _ = FileSystem.from_uri(uri)
    declared_schema = StructType.fromDDL(f"{schemas.STAGED[dataset]}, row_index bigint")
    arrow_schema = to_arrow_schema(declared_schema)
    source_names = [
        schemas.STAGED_FILE_COLUMN_NAMES.get(name, name) for name in arrow_schema.names
    ]

    def cast_array(values: pa.Array, dtype: pa.DataType) -> pa.Array:
        if pa.types.is_integer(dtype) and pa.types.is_floating(values.type):
            values = pc.trunc(pc.if_else(pc.is_nan(values), None, values))
        return values.cast(dtype, safe=not pa.types.is_floating(dtype))

    def concat_chunks(
        buffered_chunks: Iterable[tuple[pa.RecordBatch, int, date, int]],
    ) -> pa.RecordBatch:
        chunks, grid_ids, file_dates, row_offsets = zip(*buffered_chunks)
        (combined,) = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        sizes = np.array([chunk.num_rows for chunk in chunks])
        chunk_indices = np.repeat(np.arange(len(chunks)), sizes)
        columns = {"grid_id": pa.array(grid_ids).take(chunk_indices)} | dict(
            zip(combined.schema.names, combined.columns)
        )
        columns["file_date"] = pa.array(file_dates).take(chunk_indices)
        columns["row_index"] = pa.array(
            np.arange(len(chunk_indices))
            + (row_offsets - (sizes.cumsum() - sizes))[chunk_indices]
        )
        return pa.record_batch(
            [
                cast_array(columns[name], dtype)
                for name, dtype in zip(source_names, arrow_schema.types)
            ],
            arrow_schema,
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_schema, n_rows = defaultdict(list), 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(file["path"]) as source:
                row_offset = 0
                for chunk in pq.ParquetFile(source).iter_batches(
                    _CHUNK_ROWS, use_threads=False
                ):
                    schema_key = chunk.schema.remove_metadata().serialize().to_pybytes()
                    chunks_by_schema[schema_key].append(
                        (chunk, file["grid_id"], file["file_date"], row_offset)
                    )
                    row_offset, n_rows = (
                        row_offset + chunk.num_rows,
                        n_rows + chunk.num_rows,
                    )
                    if n_rows >= _BATCH_ROWS:
                        yield from map(concat_chunks, chunks_by_schema.values())
                        chunks_by_schema, n_rows = defaultdict(list), 0
        yield from map(concat_chunks, chunks_by_schema.values())

    return listing_df.mapInArrow(read_files, declared_schema)
