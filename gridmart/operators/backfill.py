"""Splits backfill requests into windows and finds the date ranges that still need to be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import (
    BACKFILL_WINDOW_DAYS,
    DEFAULT_BACKFILL,
    PERIODS_PER_DAY,
    DateRange,
)
from gridmart.operators.conform import filter_valid_periods
from gridmart.operators.frames import union_all


def get_window_columns(
    day: Column, from_date: Column, to_date: Column
) -> dict[str, Column]:
    """Return the number, start and end of the window containing ``day``, within ``from_date`` to ``to_date``."""
    index = F.floor(F.date_diff(day, from_date) / BACKFILL_WINDOW_DAYS).cast("int")
    start = F.date_add(from_date, index * BACKFILL_WINDOW_DAYS)
    end = F.least(F.date_add(start, BACKFILL_WINDOW_DAYS - 1), to_date)
    return {"window_no": index + 1, "window_start": start, "window_end": end}


def split_requests_into_windows(
    requests_df: DataFrame, default_range: DateRange = DEFAULT_BACKFILL
) -> DataFrame:
    """Split each request into consecutive, non-overlapping windows, truncating the last at the request's end."""
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    offsets = F.sequence(
        F.lit(0), F.date_diff(to_date, from_date), F.lit(BACKFILL_WINDOW_DAYS)
    )
    return (
        _normalise_requests(requests_df, default_range)
        .withColumn("offset", F.explode(offsets))
        .withColumns(
            get_window_columns(F.date_add(from_date, "offset"), from_date, to_date)
        )
        .select("request_id", "window_no", "grid_id", "window_start", "window_end")
        .withColumn("day_count", F.date_diff("window_end", "window_start") + 1)
    )


def select_requested_files(
    landed_df: DataFrame,
    requests_df: DataFrame,
    default_range: DateRange = DEFAULT_BACKFILL,
) -> DataFrame:
    """Return the ``file_id`` of each landed file whose date is covered by a request for its grid.

    A date is covered if the running maximum of the requests' end dates is on or after it. This needs only one row
    per grid and date, however many requests overlap.
    """
    request_starts_df = _normalise_requests(requests_df, default_range).select(
        "grid_id", F.col("from_date").alias("file_date"), "to_date"
    )
    files_df = landed_df.select("file_id", "grid_id", "file_date")
    dates_df = (
        union_all([request_starts_df, files_df])
        .groupBy("grid_id", "file_date")
        .agg(F.max("to_date").alias("to_date"))
    )
    max_to_date = F.max("to_date").over(
        Window.partitionBy("grid_id").orderBy("file_date")
    )
    covered_df = dates_df.withColumn("reach", max_to_date).filter(
        F.col("reach") >= F.col("file_date")
    )
    return files_df.join(covered_df, ["grid_id", "file_date"], "left_semi").select(
        "file_id"
    )


def find_unloaded_ranges(
    requests_df: DataFrame,
    national_df: DataFrame,
    default_range: DateRange = DEFAULT_BACKFILL,
) -> DataFrame:
    """Return each grid's maximal ranges of consecutive days that are requested but not yet fully loaded.

    Uses a sweep line instead of exploding requests into days. Each request and each complete day emits a start
    and an end event. Events are summed per grid and date, and running totals give the state between them.
    A grid's window partition therefore has at most one row per date, however many requests it has.
    """
    loaded_df = (
        filter_valid_periods(national_df)
        .groupBy("grid_id", "period_date")
        .agg(F.count_distinct("period_from").alias("n"))
    )
    is_complete = (F.col("n") >= PERIODS_PER_DAY).cast("int")
    events_df = union_all(
        [
            _to_boundary_events(
                _normalise_requests(requests_df, default_range), "from_date", "to_date"
            ).select("grid_id", "day", F.col("step").alias("requests")),
            _to_boundary_events(loaded_df, "period_date", "period_date").select(
                "grid_id",
                "day",
                (F.col("step") * is_complete).alias("complete"),
                F.when(F.col("step") > 0, F.col("n")).alias("periods"),
            ),
        ]
    )
    sum_columns = ("requests", "complete", "periods")
    daily_totals_df = (
        events_df.fillna(0, sum_columns)
        .groupBy("grid_id", "day")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )

    grid_window = Window.partitionBy("grid_id").orderBy("day")
    intervals_df = daily_totals_df.withColumns(
        {
            "is_outstanding": (F.sum("requests").over(grid_window) > 0)
            & (F.sum("complete").over(grid_window) == 0),
            "until": F.date_sub(F.lead("day").over(grid_window), 1),
        }
    )
    return (
        intervals_df.withColumn(
            "run_no", F.count_if(~F.col("is_outstanding")).over(grid_window)
        )
        .filter("is_outstanding")
        .groupBy("grid_id", "run_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            (F.date_diff(F.max("until"), F.min("day")) + 1).alias("day_count"),
            F.sum("periods").alias("periods_loaded"),
        )
        .drop("run_no")
    )


def _normalise_requests(requests_df: DataFrame, default_range: DateRange) -> DataFrame:
    """Fill null bounds from the default range and drop requests that start after they end."""
    bounds = {
        "from_date": F.coalesce("from_date", F.lit(default_range.first)),
        "to_date": F.coalesce("to_date", F.lit(default_range.last)),
    }
    return requests_df.withColumns(bounds).filter(
        F.col("from_date") <= F.col("to_date")
    )


def _to_boundary_events(
    ranges_df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Emit two events per range: ``step`` 1 on its first ``day``, and -1 on the day after its last."""
    start_event = F.struct(F.col(start_column).alias("day"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.date_add(end_column, 1).alias("day"), F.lit(-1).alias("step")
    )
    return ranges_df.select("*", F.inline(F.array(start_event, end_event)))
