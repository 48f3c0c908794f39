"""Imputation of intensity for half-hour periods without a measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import MINUTES_PER_DAY
from gridmart.functions.numbers import valid_intensity_or_null
from gridmart.functions.periods import to_epoch_minute

_BLOCK_MINUTES = 7 * MINUTES_PER_DAY


def impute_intensity(readings: DataFrame, max_span_minutes: int = 180) -> DataFrame:
    """Return ``filled_intensity`` and the imputation ``method`` for each national reading.

    In order of preference, use the reading's valid actual; linear interpolation between the previous and next
    valid actuals, if they are at most ``max_span_minutes`` apart; or the reading's valid forecast.

    Each grid's history is partitioned into weekly blocks that are processed in parallel. Measurements near a
    block boundary are replicated into the adjacent block.
    """
    block_minutes = max(_BLOCK_MINUTES, max_span_minutes)
    minute, actual = F.col("minute"), F.col("actual")
    overlap = F.when(actual.isNotNull(), max_span_minutes).otherwise(0)
    block_ids = F.sequence(
        F.floor((minute - overlap) / block_minutes),
        F.floor((minute + overlap) / block_minutes),
    )
    block_readings = readings.select(
        "grid_id",
        "period_from",
        to_epoch_minute("period_from").alias("minute"),
        valid_intensity_or_null("actual_intensity").alias("actual"),
        valid_intensity_or_null("forecast_intensity").alias("forecast"),
    ).withColumn("block", F.explode(block_ids))

    # A preceding frame takes one pass per sort order, whereas a following frame is rescanned for every row.
    running_window = Window.partitionBy("grid_id", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_measurement = F.last(
        F.when(actual.isNotNull(), F.struct(minute, actual)), ignorenulls=True
    )
    neighbours = {
        "before": last_measurement.over(running_window.orderBy(minute)),
        "after": last_measurement.over(running_window.orderBy(minute.desc())),
    }

    before, after = F.col("before"), F.col("after")
    span = after["minute"] - before["minute"]
    interpolated = (
        before["actual"]
        + (after["actual"] - before["actual"]) * (minute - before["minute"]) / span
    )
    candidates = {
        "measured": actual.cast("double"),
        "interpolated": F.when(span.between(1, max_span_minutes), interpolated),
        "forecast": F.col("forecast"),
    }
    methods = [F.when(value.isNotNull(), name) for name, value in candidates.items()]
    return (
        block_readings.withColumns(neighbours)
        .filter(F.col("block") == F.floor(minute / block_minutes))
        .select(
            "grid_id",
            "period_from",
            F.coalesce(*candidates.values()).alias("filled_intensity"),
            F.coalesce(*methods, F.lit("none")).alias("method"),
        )
    )
