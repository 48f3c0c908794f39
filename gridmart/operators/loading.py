"""Transformations for loading staged files into the raw tables.

A staged file holds one dataset's rows for a grid and day, and overwrites the raw rows for that grid and day.
Rows outside the file date are skipped, so adjacent days are never affected. If any value overflows its raw
column type, the load for that grid and day is rolled back in every dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import GENERATION, INTENSITY, REGIONAL, Dataset
from gridmart.functions.periods import is_stray, parse_date_prefix
from gridmart.operators.conform import union_by_table
from gridmart.operators.frames import union_all
from gridmart.sources.dealing import compute_task_count
from gridmart.sources.schemas import POSITION_COLUMNS
from gridmart.sources.table import cluster_by

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"

# Staged-to-raw column name mapping, for the names that differ.
_RAW_NAMES = {
    "from_text": "from_date",
    "to_text": "to_date",
    "intensity_forecast": "forecast",
    "intensity_actual": "actual",
    "percentage": "perc",
}
_RAW_TYPES = {"forecast": "int", "actual": "int", "perc": "float"}
_INTEGER_COLUMNS = {
    INTENSITY: ("intensity_forecast", "intensity_actual"),
    GENERATION: (),
    REGIONAL: ("intensity_forecast",),
}
_FILE_KEY = ["raw_table", "grid_id", "file_date"]


def fits_raw_table(dataset: Dataset) -> Column:
    """Return whether every intensity value in a staged row is null or fits a 32-bit integer."""
    in_range = F.lit(True)
    for name in _INTEGER_COLUMNS[dataset]:
        in_range &= F.col(name).eqNullSafe(F.col(name).try_cast("int"))
    return in_range


def rename_to_raw_columns(staged: DataFrame) -> DataFrame:
    """Rename staged columns to their raw table names."""
    return staged.withColumnsRenamed(_RAW_NAMES)


def rows_to_insert(staged: DataFrame) -> DataFrame:
    """Return staged rows that match their file date, converted to the raw schema, with a ``day`` column."""
    return _cast_to_raw_types(
        rename_to_raw_columns(staged.filter(~is_stray()))
    ).withColumnRenamed("file_date", "day")


def assign_ids(
    df: DataFrame,
    dataset: Dataset,
    first_id: int,
    partition_cols: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Assign ids starting at ``first_id`` to the output of `rows_to_insert` and cluster it by ``partition_cols``.

    Each task generates ids independently, so they are not consecutive. They increase in document order if
    the position columns are present, and in input file order otherwise.
    """
    new_id = F.monotonically_increasing_id() + first_id
    if not set(POSITION_COLUMNS[dataset]) <= set(df.columns):
        return cluster_by(df.withColumn("id", new_id), partition_cols, n_rows)
    sort_cols = [*partition_cols, "grid_id", *POSITION_COLUMNS[dataset]]
    repartitioned = df.repartitionByRange(
        compute_task_count(df.sparkSession, n_rows), *sort_cols
    )
    return repartitioned.sortWithinPartitions(*sort_cols).withColumn("id", new_id)


def with_day(raw: DataFrame) -> DataFrame:
    """Add the ``day`` column that loads overwrite by, if missing, from the date prefix of ``from_date``."""
    return (
        raw
        if "day" in raw.columns
        else raw.withColumn("day", parse_date_prefix("from_date"))
    )


def control_total_aggs(df: DataFrame, *columns: str) -> list[Column]:
    """Build ``<name>_sum`` control totals for the given raw columns. The total of a missing column is null."""
    types = {"forecast": "bigint", "actual": "bigint", "perc": "double"}
    values = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in columns
    }
    return [
        F.sum(value.cast(types[name])).alias(f"{name}_sum")
        for name, value in values.items()
    ]


def count_by_grid_and_day(
    raw: Mapping[Dataset, DataFrame], *partition_cols: str
) -> DataFrame:
    """Count raw rows by ``raw_table``, grid, ``day`` and any additional ``partition_cols``."""
    combined = union_by_table({dataset: with_day(df) for dataset, df in raw.items()})
    return combined.groupBy("raw_table", "grid_id", "day", *partition_cols).count()


def plan_load(
    staged: Mapping[Dataset, DataFrame],
    raw: Mapping[Dataset, DataFrame],
    files: DataFrame | None = None,
    raw_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the load log: each staged file's status and its deleted, inserted and skipped row counts.

    ``files`` lists staged files by dataset, grid and date so that empty files are logged too. Both sides
    are aggregated per file before the join, which keeps it as small as the log. Pass a precomputed
    `count_by_grid_and_day` result as ``raw_counts`` to avoid rescanning ``raw``.
    """
    staged_rows = union_by_table(
        {
            dataset: _prepare_staged_for_log(df, dataset)
            for dataset, df in staged.items()
        }
    )
    if files is not None:
        files_by_dataset = {
            dataset: files.filter(F.col("dataset") == dataset.name)
            for dataset in staged
        }
        staged_rows = union_all(
            [staged_rows, union_by_table(files_by_dataset).select(*_FILE_KEY)]
        )
    file_stats = staged_rows.groupBy(*_FILE_KEY).agg(
        F.count_if("is_stray").alias("strays_skipped"),
        F.count_if(~F.col("is_stray")).alias("rows_inserted"),
        F.count_if("overflows").alias("overflows"),
        *control_total_aggs(staged_rows, "forecast", "perc"),
    )
    if raw_counts is None:
        raw_counts = count_by_grid_and_day(
            {dataset: raw[dataset] for dataset in staged}
        )
    delete_counts = raw_counts.groupBy(
        "raw_table", "grid_id", F.col("day").alias("file_date")
    ).agg(F.sum("count").alias("rows_deleted"))

    can_commit = F.col("commits")
    count_cols = ("rows_deleted", "rows_inserted")
    return (
        file_stats.withColumn(
            "commits",
            F.sum("overflows").over(Window.partitionBy("grid_id", "file_date")) == 0,
        )
        .join(delete_counts, _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            F.when(can_commit, COMMITTED).otherwise(ROLLED_BACK).alias("status"),
            "strays_skipped",
            *(
                F.when(can_commit, F.col(name)).alias(name)
                for name in (*count_cols, "forecast_sum", "perc_sum")
            ),
        )
        .fillna(0, count_cols)
    )


def summarise_load_by_day(log: DataFrame) -> DataFrame:
    """Aggregate the load log across datasets to one row per grid and day, the unit of commit."""
    return log.groupBy("grid_id", "file_date", "status").agg(
        F.count("*").cast("int").alias("datasets_staged"),
        *(
            F.sum(name).alias(name)
            for name in ("strays_skipped", "rows_deleted", "rows_inserted")
        ),
    )


def compute_daily_control_totals(
    raw: Mapping[Dataset, DataFrame], load_no: int
) -> DataFrame:
    """Compute control totals per raw table, grid and date prefix, and count the rows inserted by ``load_no``."""
    combined = union_by_table(raw)
    return combined.groupBy(
        "raw_table", "grid_id", F.substring("from_date", 1, 10).alias("day_text")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("load_no") == load_no).alias("rows_inserted"),
        *control_total_aggs(combined, "forecast", "actual", "perc"),
    )


def _cast_to_raw_types(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(name).try_cast(dtype)
            for name, dtype in _get_measure_types(df).items()
        }
    )


def _get_measure_types(df: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in _RAW_TYPES.items() if name in df.columns}


def _prepare_staged_for_log(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Flag and cast staged rows for the load log. Rows outside the file date are kept with null measures."""
    flags = {
        "is_stray": is_stray(),
        "overflows": ~is_stray() & ~fits_raw_table(dataset),
    }
    flagged = _cast_to_raw_types(rename_to_raw_columns(staged.withColumns(flags)))
    return flagged.withColumns(
        {
            name: F.when(~F.col("is_stray"), F.col(name))
            for name in _get_measure_types(flagged)
        }
    )
