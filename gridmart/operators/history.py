"""Tracks changes over time: region name history (SCD Type 2) and late-arriving actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import INTENSITY
from gridmart.functions.periods import from_epoch_minute
from gridmart.operators.conform import filter_valid_periods
from gridmart.operators.loading import fits_raw_table
from gridmart.operators.readings import (
    NATIONAL_READING_KEY,
    SERIES_KEY,
    UNPARSED_READING_KEY,
    get_latest_records,
)
from gridmart.operators.sequences import find_runs


def build_region_name_history(regional_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of region names, with exactly one current version per region.

    Each period takes its names from its most recently loaded row. Gaps between periods do not end a version,
    and reverting to earlier names starts a new one.
    """
    name_columns = ("dno_region", "region_shortname")
    versions_df = find_runs(
        filter_valid_periods(
            get_latest_records(regional_df, UNPARSED_READING_KEY, *name_columns)
        ),
        SERIES_KEY,
        same=name_columns,
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_minute")
    next_version_start = F.lead("first_minute").over(series_window)
    return versions_df.select(
        *SERIES_KEY,
        F.row_number().over(series_window).alias("version_no"),
        *name_columns,
        from_epoch_minute("first_minute").alias("valid_from"),
        from_epoch_minute(next_version_start).alias("valid_to"),
        next_version_start.isNull().alias("is_current"),
        F.col("periods").alias("period_count"),
    )


def merge_actuals(readings_df: DataFrame, refetched_df: DataFrame) -> DataFrame:
    """Upsert refetched staged readings into `national_readings` or an earlier merge, recording each row's ``action``.

    A new period is ``inserted``. An existing one is ``updated`` if its actual has changed; it keeps its
    forecast, which was made beforehand, and a null never overwrites an actual. Staged rows are deduplicated
    by latest file date, with ties broken by the highest actual and then the highest forecast.
    """
    join_keys = list(NATIONAL_READING_KEY)
    target_df = readings_df.withColumn("is_known", F.lit(True))
    update_struct = F.struct(
        "file_date",
        F.col("intensity_actual").cast("int").alias("actual"),
        F.col("intensity_forecast").cast("int").alias("forecast"),
    )
    updates_df = (
        filter_valid_periods(refetched_df.filter(fits_raw_table(INTENSITY)))
        .groupBy(*join_keys)
        .agg(F.max(update_struct).alias("offer"))
    )

    is_new = F.col("is_known").isNull()
    merged_actual = F.coalesce("offer.actual", "actual_intensity")
    is_unchanged = merged_actual.eqNullSafe(F.col("actual_intensity"))
    return target_df.join(updates_df, join_keys, "full").select(
        "grid_id",
        "period_from",
        F.when(is_new, F.col("offer.forecast"))
        .otherwise(F.col("forecast_intensity"))
        .alias("forecast_intensity"),
        merged_actual.alias("actual_intensity"),
        F.when(is_new, "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
        .alias("action"),
    )
