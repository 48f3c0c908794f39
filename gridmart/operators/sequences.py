"""Find runs of consecutive periods (gaps and islands) without sorting a whole series in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.periods import to_epoch_minute


def find_runs(
    df: DataFrame,
    series_keys: Sequence[str],
    *,
    continues: Callable[[Column], Column] = F.isnotnull,
    same: Sequence[str] = (),
    totals: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of adjacent rows, with ``first_minute``, ``last_minute`` and ``periods``.

    ``df`` must have one row per series and ``period_from``. Adjacent rows belong to one run if their ``same``
    columns are equal (null-safe) and ``continues`` is true for the gap between them in minutes. Within each
    run, the ``totals`` columns are summed and the ``peaks`` columns are reduced to their maximum.

    Runs are first found within each day, which distributes a long series across many tasks. A second pass
    merges them across day boundaries, so the task for a series processes partial runs instead of readings.
    """

    def merge_adjacent(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_minute")
        continues_run = continues(
            F.col("first_minute") - F.lag("last_minute").over(window)
        )
        for name in same:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn("starts_run", ~continues_run.eqNullSafe(True))
            .withColumn("run_no", F.count_if("starts_run").over(cumulative_window))
            .groupBy(*keys, "run_no", *same)
            .agg(
                F.min("first_minute").alias("first_minute"),
                *(F.max(name).alias(name) for name in ("last_minute", *peaks)),
                *(F.sum(name).alias(name) for name in ("periods", *totals)),
            )
            .drop("run_no")
        )

    minute = to_epoch_minute("period_from")
    initial_segments = df.withColumns(
        {
            "first_minute": minute,
            "last_minute": minute,
            "periods": F.lit(1),
            "day": F.to_date("period_from"),
        }
    )
    return merge_adjacent(
        merge_adjacent(initial_segments, [*series_keys, "day"]), series_keys
    )
