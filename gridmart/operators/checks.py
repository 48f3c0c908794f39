"""Data quality checks that find the rows behind a failed test and validate the models' assumptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import (
    CALENDAR,
    GENERATION,
    INDEX_LABELS,
    INTENSITY,
    NATIONAL_REGION_ID,
    REGIONAL,
    Dataset,
    DateRange,
)
from gridmart.functions import keys
from gridmart.functions.numbers import nan_to_null
from gridmart.operators.conform import (
    VIEW_NAMES,
    filter_valid_periods,
    union_by_table,
    staging_view,
)
from gridmart.operators.data_tests import repeated
from gridmart.operators.dimensions import build_region_dimension
from gridmart.operators.facts import intensity_rows
from gridmart.operators.frames import union_all
from gridmart.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    UNPARSED_READING_KEY,
    union_mix_rows,
)

_REQUIRED_COLUMNS = ("period_from", "period_to", "region_id", "fuel_type")

# A mix is complete if its shares add up to between 99.0 and 101.0 percent.
_COMPLETE_MIX_BOUNDS_TENTHS = (990, 1010)


def count_nulls(conformed_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the nulls in every staging view column except ``id`` and ``grid_id``, scanning each view once."""
    count_dfs = []
    for dataset, df in conformed_dfs.items():
        staging_df = staging_view(df, dataset)
        columns = [name for name in staging_df.columns if name not in ("id", "grid_id")]
        totals_df = staging_df.agg(
            F.count("*").alias("row_count"),
            *(F.count(name).alias(name) for name in columns),
        )
        column_counts_df = totals_df.unpivot(
            "row_count", columns, "column_name", "value_count"
        )
        count_dfs.append(
            column_counts_df.withColumn("model", F.lit(VIEW_NAMES[dataset]))
        )
    null_count = F.col("row_count") - F.col("value_count")
    is_required = F.col("column_name").isin(*_REQUIRED_COLUMNS)
    return union_all(count_dfs).select(
        "model",
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        is_required.alias("is_required"),
        (~is_required | (null_count == 0)).alias("passed"),
    )


def find_duplicate_keys(conformed_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the duplicate surrogate keys in the region dimension and the fact tables."""
    national_df = conformed_dfs[INTENSITY]
    generation_df = conformed_dfs[GENERATION]
    regional_df = conformed_dfs[REGIONAL]
    models = {
        "dim_region": (
            build_region_dimension(national_df, generation_df, regional_df),
            F.col("region_key"),
        ),
        "fct_half_hourly_intensity": (
            intensity_rows(national_df, regional_df),
            keys.intensity_key(),
        ),
        "fct_half_hourly_generation": (
            union_mix_rows(generation_df, regional_df),
            keys.generation_key(),
        ),
    }
    key_dfs = (
        df.select(F.lit(model).alias("model"), key.alias("key_value"))
        for model, (df, key) in models.items()
    )
    return repeated(union_all(key_dfs), ["model", "key_value"])


def find_duplicate_shares(
    generation_df: DataFrame, regional_df: DataFrame
) -> DataFrame:
    """Return each period, region and fuel with duplicate rows, flagging those whose shares conflict."""
    value_counts_df = (
        union_mix_rows(generation_df, regional_df)
        .groupBy(*keys.GENERATION_GRAIN, "fuel_percentage")
        .count()
    )
    share = nan_to_null("fuel_percentage")
    return (
        value_counts_df.groupBy(*keys.GENERATION_GRAIN)
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("distinct_values"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min(share).alias("min_percentage"),
            F.max(share).alias("max_percentage"),
        )
        .filter(F.col("n_records") > 1)
    )


def find_unknown_labels(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the unknown index labels per raw table and grid, with the first row id as an example."""
    invalid_df = union_by_table(raw_dfs).filter(
        ~F.col("intensity_index").isin(*INDEX_LABELS)
    )
    return invalid_df.groupBy(
        "raw_table", "grid_id", F.col("intensity_index").alias("bad_value")
    ).agg(F.count("*").alias("n_records"), F.min("id").alias("first_id"))


def count_orphans(
    conformed_dfs: Mapping[Dataset, DataFrame], calendar: DateRange = CALENDAR
) -> DataFrame:
    """Count the fact rows dated outside the calendar and the mix rows without a reading, per grid and day.

    Child and parent rows are counted in one aggregation per period, which avoids a join and any fan-out from
    duplicate parents. A regional row includes its own reading, so within the calendar it is only
    relevant if its region is 0.
    """

    def count_rows_from(*datasets: Dataset) -> Column:
        return F.count_if(
            F.col("raw_table").isin([dataset.raw_table for dataset in datasets])
        )

    is_outside_calendar = ~calendar.covers("period_date")
    is_relevant = ~calendar.covers_text("from_text") | (
        F.col("region_id") == NATIONAL_REGION_ID
    )
    period_counts_df = (
        filter_valid_periods(union_by_table(conformed_dfs).filter(is_relevant))
        .groupBy(*READING_KEY, "period_date")
        .agg(
            (
                count_rows_from(INTENSITY)
                + F.least(count_rows_from(REGIONAL), F.lit(1))
            ).alias("intensity_rows"),
            count_rows_from(GENERATION, REGIONAL).alias("generation_rows"),
        )
    )
    orphan_counts = {
        "intensity_to_date": F.when(is_outside_calendar, F.col("intensity_rows")),
        "generation_to_date": F.when(is_outside_calendar, F.col("generation_rows")),
        "generation_to_intensity": F.when(
            F.col("intensity_rows") == 0, F.col("generation_rows")
        ),
    }
    group_keys = ["grid_id", "period_date"]
    return (
        period_counts_df.groupBy(*group_keys)
        .agg(*(F.sum(count).alias(name) for name, count in orphan_counts.items()))
        .unpivot(group_keys, list(orphan_counts), "relationship", "orphan_rows")
        .filter(F.col("orphan_rows") > 0)
        .select("relationship", *group_keys, "orphan_rows")
    )


def is_complete_mix() -> Column:
    """Return a predicate that is true when the shares of a `pivot_period_mixes` row sum to about 100."""
    return F.col("total_tenths").between(*_COMPLETE_MIX_BOUNDS_TENTHS)


def find_incomplete_mixes(mixes_df: DataFrame) -> DataFrame:
    """Return the `pivot_period_mixes` rows whose shares do not sum to about 100."""
    return mixes_df.filter(~is_complete_mix()).select(
        *SERIES_KEY,
        "period_from",
        (F.col("total_tenths") / 10).alias("total_percentage"),
        "fuel_count",
        (F.col("fuel_count") - F.col("value_count")).alias("missing_values"),
    )


def find_inconsistent_regional_periods(regional_df: DataFrame) -> DataFrame:
    """Return the regional periods whose fuel rows disagree on the forecast or label. Null counts as a value."""
    variants_df = filter_valid_periods(
        regional_df.groupBy(
            *UNPARSED_READING_KEY, "forecast_intensity", "intensity_index"
        ).count()
    )
    reading_window = Window.partitionBy(*READING_KEY)
    conflicts_df = variants_df.withColumn(
        "variants", F.count("*").over(reading_window)
    ).filter(F.col("variants") > 1)
    ranked_df = conflicts_df.withColumns(
        {
            "forecast_no": F.dense_rank().over(
                reading_window.orderBy("forecast_intensity")
            ),
            "index_no": F.dense_rank().over(reading_window.orderBy("intensity_index")),
        }
    )
    return ranked_df.groupBy(*SERIES_KEY, "period_from").agg(
        F.sum("count").alias("row_count"),
        F.max("forecast_no").cast("bigint").alias("forecast_variants"),
        F.max("index_no").cast("bigint").alias("index_variants"),
        F.min("forecast_intensity").alias("min_forecast"),
        F.max("forecast_intensity").alias("max_forecast"),
    )
