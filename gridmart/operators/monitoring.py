"""Feed monitoring: file coverage, data freshness, load lateness and time series gaps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import (
    CALENDAR,
    DATASETS,
    INTENSITY,
    PERIOD_MINUTES,
    PERIODS_PER_DAY,
    Dataset,
    DateRange,
)
from gridmart.functions.periods import parse_period, from_epoch_minute
from gridmart.operators.conform import (
    filter_valid_periods,
    union_by_table,
    union_valid_periods,
)
from gridmart.operators.dimensions import build_date_dimension
from gridmart.operators.frames import evaluate_once, union_all
from gridmart.operators.readings import SERIES_KEY
from gridmart.operators.sequences import find_runs
from gridmart.operators.validation import aggregate_by_file

# Sketches keep 2^14 hashes: exact up to that many values, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14


class StaleDataError(RuntimeError):
    """Raised when a grid has no national readings for the day that is about to be transformed."""


def compute_file_coverage(landed: DataFrame, validated: DataFrame) -> DataFrame:
    """Report whether a usable file has landed for each dataset and day between a grid's first and last file."""
    period = parse_period("from_text")
    same_day_period = F.when(
        F.col("is_valid") & (period.cast("date") == F.col("file_date")), period
    )
    # The set is bounded by the number of minutes in a day, regardless of file size.
    file_stats = aggregate_by_file(
        validated, F.size(F.collect_set(same_day_period)).alias("periods")
    )

    expected_files = (
        landed.groupBy("grid_id")
        .agg(F.sequence(F.min("file_date"), F.max("file_date")).alias("days"))
        .select("grid_id", F.explode("days").alias("file_date"))
        .withColumn("dataset", F.explode(F.lit([dataset.name for dataset in DATASETS])))
    )
    status = (
        F.when(F.col("file_id").isNull(), "missing")
        .when(~F.col("is_readable"), "unreadable")
        .when(F.col("records_total") == 0, "empty")
        .when(F.col("periods") < PERIODS_PER_DAY, "incomplete")
        .otherwise("complete")
    )
    join_keys = ["grid_id", "dataset", "file_date"]
    return expected_files.join(file_stats, join_keys, "left").select(
        *join_keys,
        status.alias("status"),
        F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods"),
    )


def freshness(conformed: Mapping[Dataset, DataFrame], target_date: date) -> DataFrame:
    """Report whether each grid and raw table has rows on or after ``target_date``, and its lag in days."""
    combined = evaluate_once(
        union_by_table(conformed), period_from=parse_period("from_text")
    )

    def freshness_metrics(dataset: Dataset) -> Column:
        period = F.when(F.col("raw_table") == dataset.raw_table, F.col("period_from"))
        return F.struct(
            F.lit(dataset.raw_table).alias("raw_table"),
            F.count_if(period.cast("date") >= target_date).alias("fresh_rows"),
            F.max(period).alias("latest_period"),
        )

    grid_stats = combined.groupBy("grid_id").agg(
        F.array(*map(freshness_metrics, conformed)).alias("tables")
    )
    is_fresh = F.col("fresh_rows") > 0
    lag_days = F.date_diff(F.lit(target_date), F.col("latest_period").cast("date"))
    return grid_stats.select("grid_id", F.inline("tables")).select(
        "grid_id",
        "raw_table",
        "fresh_rows",
        is_fresh.alias("is_fresh"),
        "latest_period",
        F.when(is_fresh, 0).otherwise(lag_days).alias("days_behind"),
    )


def count_fresh_national_rows(
    conformed: Mapping[Dataset, DataFrame],
    target_date: date,
    summaries: Iterable[DataFrame] | None = None,
) -> DataFrame:
    """Count national readings on or after ``target_date`` as ``fresh_rows``, for every grid in any raw table.

    Pass table ``summaries`` that list all grids to limit the scan to recent national rows.
    """
    fresh_rows = filter_valid_periods(
        conformed[INTENSITY].filter(DateRange(target_date).covers_text("from_text"))
    )
    grid_sources = conformed.values() if summaries is None else summaries
    combined = union_all(
        [
            fresh_rows.select("grid_id", "period_from"),
            *(df.select("grid_id") for df in grid_sources),
        ]
    )
    return combined.groupBy("grid_id").agg(F.count("period_from").alias("fresh_rows"))


def require_fresh(
    conformed: Mapping[Dataset, DataFrame],
    target_date: date,
    grid_id: int | None = None,
) -> None:
    """Raise `StaleDataError` unless the given grid (by default, every grid) has fresh national rows."""
    fresh_counts = count_fresh_national_rows(conformed, target_date)
    if grid_id is not None:
        fresh_counts = fresh_counts.filter(F.col("grid_id") == grid_id)
    stale_grid_id = F.when(F.col("fresh_rows") == 0, F.col("grid_id"))
    grid_count, stale_count, example_id = fresh_counts.agg(
        F.count("*"), F.count(stale_grid_id), F.min(stale_grid_id)
    ).first()
    if not grid_count:
        raise StaleDataError(f"No readings at all, so none for {target_date}")
    if stale_count:
        raise StaleDataError(
            f"No national readings for {target_date} in {stale_count} grid(s), such as {example_id}"
        )


def find_series_gaps(conformed: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Find the gaps between the first and last period of each series in the raw tables."""
    series_keys = ("raw_table", *SERIES_KEY)
    periods = filter_valid_periods(
        union_by_table(conformed).select(*series_keys, "from_text").distinct()
    )
    runs = find_runs(
        periods, series_keys, continues=lambda minutes: minutes <= PERIOD_MINUTES
    )
    window = Window.partitionBy(*series_keys).orderBy("first_minute")
    gap_start = F.col("last_minute") + PERIOD_MINUTES
    gap_end = F.col("next_minute")
    return (
        runs.withColumn("next_minute", F.lead("first_minute").over(window))
        .filter(gap_end.isNotNull())
        .select(
            *series_keys,
            from_epoch_minute(gap_start).alias("gap_from"),
            from_epoch_minute(gap_end).alias("gap_to"),
            F.ceil((gap_end - gap_start) / PERIOD_MINUTES).alias("missing_count"),
        )
    )


def compute_load_lateness(conformed: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count late and reloaded days per raw table and grid. A day is late if first loaded after the following day."""
    daily_loads = (
        union_valid_periods(conformed)
        .filter(F.col("loaded_at").isNotNull())
        .groupBy("raw_table", "grid_id", "period_date")
        .agg(
            (F.date_diff(F.min("loaded_at").cast("date"), "period_date") - 1).alias(
                "delay"
            ),
            (F.min("loaded_at") < F.max("loaded_at")).alias("is_reloaded"),
        )
    )
    return daily_loads.groupBy("raw_table", "grid_id").agg(
        F.count("*").alias("days_loaded"),
        F.count_if(F.col("delay") > 0).alias("late_days"),
        F.count_if("is_reloaded").alias("reloaded_days"),
        F.max("delay").alias("max_delay_days"),
        F.median("delay").alias("median_delay_days"),
    )


def profile_distinct_counts(conformed: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct series and readings per raw table, by day and over ``all`` days.

    Only fixed-size sketches are shuffled, and the overall estimate merges the daily sketches. A merged theta
    sketch retains only the smallest hashes of its set, so duplicates and row order do not affect estimates.
    """
    distinct_keys = {
        "series": SERIES_KEY,
        "readings": (*SERIES_KEY, "period_from", "fuel_type"),
    }
    daily_sketches = (
        union_valid_periods(conformed)
        .groupBy("raw_table", "period_date")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(F.xxhash64(*cols), _SKETCH_BITS).alias(name)
                for name, cols in distinct_keys.items()
            ),
        )
    )
    labelled = daily_sketches.withColumn(
        "day_label",
        F.explode(F.array(F.col("period_date").cast("string"), F.lit("all"))),
    )
    return labelled.groupBy("raw_table", "day_label").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                f"{name}_estimate"
            )
            for name in distinct_keys
        ),
    )


def compute_calendar_coverage(
    national: DataFrame, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return the date dimension with daily counts of reporting grids, complete grids and loaded periods."""
    grid_days = (
        filter_valid_periods(national)
        .groupBy("grid_id", "period_date")
        .agg(F.count_distinct("period_from").alias("n"))
    )
    count_aggs = {
        "grids_reporting": F.count("*"),
        "grids_complete": F.count_if(F.col("n") >= PERIODS_PER_DAY),
        "periods_loaded": F.sum("n"),
    }
    daily_counts = grid_days.groupBy(F.col("period_date").alias("full_date")).agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    dim_date = build_date_dimension(national.sparkSession, calendar)
    return (
        dim_date.join(daily_counts, "full_date", "left")
        .fillna(0, list(count_aggs))
        .select(*dim_date.columns, *count_aggs)
    )
