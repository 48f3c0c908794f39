"""Publish staged files to the data lake unchanged, and build daily marts from those files only."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import DATASETS, INDEX_LABELS, INTENSITY, Dataset
from gridmart.operators.compare import (
    compare_intensity_marts,
    compare_marts,
    check_equivalence_by_grid,
)
from gridmart.operators.conform import conform, filter_valid_periods
from gridmart.operators.facts import intensity_rows
from gridmart.operators.frames import union_all
from gridmart.operators.loading import rename_to_raw_columns, control_total_aggs
from gridmart.operators.marts import (
    daily_intensity,
    national_daily_intensity,
    conform_staged_readings,
)
from gridmart.operators.readings import union_mix_rows
from gridmart.operators.subsets import FileSet
from gridmart.plans.candidate import MART_BUILDERS
from gridmart.plans.holds import GENERATION_FACT, INTENSITY_FACT, MARTS, PARENTS
from gridmart.session import run_concurrently
from gridmart.sources import schemas
from gridmart.sources.table import Table, cluster_by

logger = logging.getLogger(__name__)


class NothingStagedError(FileNotFoundError):
    """Raised when a required dataset has no staged rows."""


@dataclass(frozen=True)
class Lake:
    """The data lake tables under a root path."""

    spark: SparkSession
    root: str

    def raw(self, dataset: Dataset) -> Table:
        """Return the table that holds a dataset's unmodified staged rows."""
        path = f"{self.root}/raw/{dataset.name}"
        return Table(
            self.spark,
            path,
            schemas.STAGED[dataset],
            ("file_date",),
            file_names=schemas.STAGED_FILE_COLUMN_NAMES,
        )

    @property
    def daily_intensity(self) -> Table:
        """The curated national mart."""
        path = f"{self.root}/curated/mart_daily_intensity"
        return Table(self.spark, path, schemas.LAKE_DAILY_INTENSITY, ("period_date",))

    def mart(self, name: str) -> Table:
        """Return the lake's all-region version of a warehouse mart, using the staged files' wider numeric types."""
        schema = (
            schemas.MODELS[name]
            .replace(" int,", " bigint,")
            .replace(" float,", " double,")
        )
        return Table(
            self.spark,
            f"{self.root}/curated/all_regions/{name}",
            schema,
            ("period_date",),
        )

    @property
    def comparison(self) -> Table:
        """The latest row-level comparison of all three marts against the warehouse."""
        return Table(
            self.spark, f"{self.root}/reports/mart_comparison", schemas.MART_COMPARISON
        )

    @property
    def equivalence(self) -> Table:
        """The latest equivalence check against the warehouse."""
        return Table(
            self.spark,
            f"{self.root}/reports/mart_equivalence",
            schemas.MART_EQUIVALENCE,
        )


def publish(lake: Lake, staged_dfs: Mapping[Dataset, DataFrame]) -> None:
    """Copy the staged rows of one or more datasets unchanged. Each staged file overwrites its own grid and day.

    If any of the datasets has no rows, nothing is published and `NothingStagedError` is raised.
    """
    empty_flags = run_concurrently(
        lake.spark, [df.isEmpty for df in staged_dfs.values()]
    )
    if empty_datasets := [
        dataset.name for dataset, is_empty in zip(staged_dfs, empty_flags) if is_empty
    ]:
        raise NothingStagedError(f"No staged rows for {', '.join(empty_datasets)}")
    copy_files(lake, staged_dfs)


def copy_files(lake: Lake, staged_dfs: Mapping[Dataset, DataFrame]) -> None:
    """Copy staged rows to the lake like `publish`, but allow empty datasets."""

    def copy_dataset(dataset: Dataset) -> None:
        table, df = lake.raw(dataset), staged_dfs[dataset]
        if table.exists():
            file_keys_df = df.select(
                "grid_id", F.lit(dataset.name).alias("dataset"), "file_date"
            ).distinct()
            FileSet.of(file_keys_df).replace_in(table, df, dataset)
        else:
            table.overwrite(df)

    run_concurrently(
        lake.spark, [partial(copy_dataset, dataset) for dataset in staged_dfs]
    )


def list_published_files(lake: Lake) -> DataFrame:
    """Return one row per published file, with its row count, min and max timestamp strings, and control totals."""
    file_key = ("dataset", "grid_id", "file_date")
    df = union_all(
        rename_to_raw_columns(lake.raw(dataset).read()).withColumn(
            "dataset", F.lit(dataset.name)
        )
        for dataset in DATASETS
    )
    period_totals_df = df.groupBy(*file_key, "from_date").agg(
        F.count("*").alias("rows"), *control_total_aggs(df, "forecast", "perc")
    )
    return period_totals_df.groupBy(*file_key).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("period_texts"),
        F.min("from_date").alias("first_from"),
        F.max("from_date").alias("last_from"),
        *(F.sum(name).alias(name) for name in ("forecast_sum", "perc_sum")),
    )


def curate_daily_intensity(lake: Lake) -> int:
    """Rebuild the curated mart from all published national readings, and return the number of rows written."""
    source_table = lake.raw(INTENSITY)
    if not source_table.exists():
        raise NothingStagedError(f"Nothing has been published to {source_table.path}")
    return _write_mart(
        lake.daily_intensity,
        national_daily_intensity(conform_staged_readings(source_table.read())),
    )


def curate_marts(lake: Lake) -> dict[str, int]:
    """Rebuild all three marts for every region using only the lake's files; return the row count written per mart.

    Staged rows have no id, so ties between duplicate regional rows are broken by the highest forecast, then by the
    alphabetically last label.
    """
    null_columns = {"id": F.lit(None), "loaded_at": F.lit(None)}
    raw_dfs = {
        dataset: rename_to_raw_columns(lake.raw(dataset).read()).withColumns(
            null_columns
        )
        for dataset in DATASETS
    }
    label_rank = F.array_position(F.lit(sorted(INDEX_LABELS)), F.col("intensity_index"))
    mart_dfs = _build_marts(
        raw_dfs, tie_break=F.struct(F.bitwise_not("forecast_intensity"), -label_rank)
    )
    return dict(
        zip(
            mart_dfs,
            run_concurrently(
                lake.spark,
                [
                    partial(_write_mart, lake.mart(name), mart_dfs[name])
                    for name in mart_dfs
                ],
            ),
        )
    )


def verify_marts(lake: Lake, raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Compare the curated marts with marts built from the raw tables, ignoring holds; write and return the report."""
    warehouse_marts = _build_marts(raw_dfs)
    comparison_df = union_all(
        compare_marts(name, warehouse_marts[name], lake.mart(name).read())
        for name in MARTS
    )
    lake.comparison.overwrite(comparison_df, clustered=True)
    return lake.comparison.read()


def compare_versions(raw_national: DataFrame, staged_national: DataFrame) -> DataFrame:
    """Build the national daily mart with both the warehouse and lake logic, and compare the results by day."""
    warehouse_mart = daily_intensity(
        filter_valid_periods(conform(raw_national, INTENSITY))
    )
    return compare_intensity_marts(
        warehouse_mart,
        national_daily_intensity(conform_staged_readings(staged_national)),
    )


def verify_equivalence(
    lake: Lake, raw_national: DataFrame, staged_national: DataFrame
) -> DataFrame:
    """Write and return a per-grid report on whether the warehouse and lake versions of the national mart match."""
    lake.equivalence.overwrite(
        check_equivalence_by_grid(compare_versions(raw_national, staged_national)),
        clustered=True,
    )
    return lake.equivalence.read()


def _build_marts(
    raw_dfs: Mapping[Dataset, DataFrame], tie_break: Column | None = None
) -> dict[str, DataFrame]:
    national, generation, regional = (
        conform(raw_dfs[dataset], dataset) for dataset in DATASETS
    )
    fact_dfs = {
        INTENSITY_FACT: intensity_rows(national, regional, tie_break),
        GENERATION_FACT: union_mix_rows(generation, regional),
    }
    return {
        name: build(fact_dfs[PARENTS[name][0]]) for name, build in MART_BUILDERS.items()
    }


def _write_mart(table: Table, rows: DataFrame) -> int:
    observation = Observation()
    table.overwrite(
        cluster_by(rows, table.partition_by).observe(
            observation, F.count("*").alias("rows")
        ),
        clustered=True,
    )
    row_count = observation.get.get("rows", 0)
    logger.info("Wrote %d rows to %s", row_count, table.path)
    return row_count
