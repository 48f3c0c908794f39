"""Import existing per-grid folders of daily staged files into a single staged zone."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.domain import ALL_DAYS, DATASETS, Dataset, DateRange
from gridmart.functions.periods import is_stray
from gridmart.operators.frames import union_all
from gridmart.operators.loading import rename_to_raw_columns, control_total_aggs
from gridmart.operators.subsets import FILE_KEY, FileSet
from gridmart.session import run_concurrently
from gridmart.sources.scratch import Scratch
from gridmart.sources.staged_files import read_grid_folders
from gridmart.sources.zones import Zones

logger = logging.getLogger(__name__)


def import_folders(
    zones: Zones, root: str, days: DateRange = ALL_DAYS, grid_id: int | None = None
) -> DataFrame:
    """Import ``<root>/<grid id>/<dataset>/<day>.parquet``, or a single grid's folder if ``grid_id`` is given.

    Rows are copied unchanged, and each file overwrites only its own grid, dataset and day. The returned report has one
    row per grid, dataset and day in the range; open bounds default to each grid's first and last day. Days without a
    file are reported as ``missing`` and logged as warnings.
    """
    spark = zones.spark
    sources = run_concurrently(
        spark,
        [
            partial(read_grid_folders, spark, root, dataset, days, grid_id)
            for dataset in DATASETS
        ],
    )

    def add_file_identifiers(df: DataFrame, dataset: Dataset) -> DataFrame:
        return df.withColumn("dataset", F.lit(dataset.name)).withColumn(
            "file_id", F.xxhash64(*FILE_KEY)
        )

    with Scratch(spark) as scratch:
        manifest_df = scratch.keep(
            union_all(
                add_file_identifiers(source.files, dataset)
                for dataset, source in zip(DATASETS, sources)
            )
        )
        file_set = FileSet.of(manifest_df)

        def write_staged(dataset: Dataset, df: DataFrame) -> None:
            position_columns = {
                "record_pos": F.col("row_index"),
                "region_pos": F.lit(0),
                "fuel_pos": F.lit(0),
            }
            file_set.replace_in(
                zones.staged(dataset),
                add_file_identifiers(df, dataset).withColumns(position_columns),
                dataset,
            )

        run_concurrently(
            spark,
            [
                partial(write_staged, dataset, source.rows)
                for dataset, source in zip(DATASETS, sources)
            ],
        )
        file_set.replace_in(
            zones.staged_files, manifest_df.withColumn("records_staged", F.lit(None))
        )
        zones.last_import.overwrite(
            _build_import_report(zones, manifest_df, file_set, days), clustered=True
        )

    report_df = zones.last_import.read()
    gaps_df = (
        report_df.filter("status = 'missing'")
        .groupBy("dataset", "file_date")
        .agg(F.count("*"), F.min("grid_id"))
    )
    for gap in sorted(gaps_df.collect()):
        logger.warning("Nothing is staged of %s for %s in %d grid(s), such as %d", *gap)
    return report_df


def _build_import_report(
    zones: Zones, manifest_df: DataFrame, file_set: FileSet, days: DateRange
) -> DataFrame:
    first_date = F.coalesce(F.lit(days.first), F.min("file_date"))
    last_date = F.coalesce(F.lit(days.last), F.max("file_date"))
    date_ranges_df = manifest_df.groupBy("grid_id").agg(
        F.sequence(first_date, last_date).alias("days")
    )
    expected_df = date_ranges_df.select("grid_id", F.explode("days").alias("file_date"))
    expected_df = expected_df.withColumn(
        "dataset", F.explode(F.lit([dataset.name for dataset in DATASETS]))
    )

    def compute_file_totals(dataset: Dataset) -> DataFrame:
        """Aggregate staged rows per file before joining to the file list, which may be too large to broadcast."""
        staged_df = rename_to_raw_columns(
            zones.staged(dataset)
            .read(file_set.days(dataset))
            .withColumn("is_stray", is_stray())
        )
        totals_df = staged_df.groupBy("grid_id", "file_date").agg(
            F.count("record_pos").alias("row_count"),
            F.count_if("is_stray").alias("stray_rows"),
            *control_total_aggs(staged_df, "forecast", "actual", "perc"),
        )
        return file_set.only(totals_df, dataset).withColumn(
            "dataset", F.lit(dataset.name)
        )

    combined_df = union_all(
        [expected_df, manifest_df, *map(compute_file_totals, DATASETS)]
    )
    return combined_df.groupBy(*FILE_KEY).agg(
        F.when(F.count("file_id") > 0, "imported").otherwise("missing").alias("status"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("row_count", "stray_rows")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("forecast_sum", "actual_sum", "perc_sum")
        ),
    )
