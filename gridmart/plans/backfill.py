"""Backfill a long date range in windows, resuming after an interrupted run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import DEFAULT_BACKFILL, DateRange
from gridmart.operators.backfill import get_window_columns
from gridmart.plans import intake
from gridmart.plans.load import load_staged_zone
from gridmart.plans.store import Store
from gridmart.session import running_ahead
from gridmart.sources.scratch import Scratch

logger = logging.getLogger(__name__)

# Windows share no partitions in any zone, so they can be staged concurrently. Commits are still sequential and ordered.
_MAX_CONCURRENT_WINDOWS = 3


def backfill(
    store: Store, landed_df: DataFrame, days: DateRange = DEFAULT_BACKFILL
) -> DataFrame:
    """Land, validate, stage and load each window in the range; return a report per raw table, grid and window.

    Each window is committed separately, with an idempotency token built from its date range and a digest of its
    files. An interruption therefore loses at most one window, and a rerun reloads a window only if one of its files
    has been fetched since. Grids and datasets with no file in ``landed_df`` are left unchanged in every zone and in
    the raw tables.
    """
    days = DateRange(
        days.first or DEFAULT_BACKFILL.first, days.last or DEFAULT_BACKFILL.last
    )
    zones, raw_tables = store.zones, store.raw_tables
    by_window = landed_df.filter(days.covers("file_date")).groupBy(
        *_window_bounds(days)
    )
    digests = sorted(
        by_window.agg(F.bit_xor(F.xxhash64("file_id", "fetched_at"))).collect()
    )
    tokens = {
        DateRange(*bounds): (f"backfill of {DateRange(*bounds)}", str(digest))
        for *bounds, digest in digests
    }
    commits = {window: raw_tables.find(token) for window, token in tokens.items()}
    pending_windows = [window for window, commit in commits.items() if not commit]
    logger.info(
        "Backfill of %s: %d of %d windows are still to be loaded",
        days,
        len(pending_windows),
        len(commits),
    )

    with Scratch(store.spark) as scratch:
        intake_tasks = [
            partial(intake.take_in, zones, landed_df, window, scratch)
            for window in pending_windows
        ]
        with running_ahead(
            store.spark, intake_tasks, _MAX_CONCURRENT_WINDOWS
        ) as staged_file_sets:
            for window, file_set in zip(pending_windows, staged_file_sets):
                commits[window] = load_staged_zone(
                    zones, raw_tables, window, file_set, tokens[window]
                )
                logger.info("Backfill of %s: committed", window)

    return (
        raw_tables.log(*commits.values())
        .groupBy("raw_table", "grid_id", *_window_bounds(days))
        .agg(
            F.count("*").alias("days_replaced"),
            *(
                F.sum(name).alias(name)
                for name in (
                    "rows_deleted",
                    "rows_inserted",
                    "forecast_sum",
                    "perc_sum",
                )
            ),
        )
    )


def _window_bounds(days: DateRange) -> list[Column]:
    window = get_window_columns(F.col("file_date"), F.lit(days.first), F.lit(days.last))
    return [window[name].alias(name) for name in ("window_start", "window_end")]
