"""Exponential smoothing of forecast errors over a grid's full history, computed for all days in parallel.

The recurrence ``state = DECAY_FACTOR * state + (1 - DECAY_FACTOR) * value`` is linear, so the state before a reading
is the sum of two terms: the contribution of that day's earlier readings, and the start-of-day state decayed once per
earlier reading. The first term is a running sum within the day. The second needs only one aggregate row per day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.analytics.errors import get_valid_forecast_errors

DECAY_FACTOR = 0.9

# After this many readings, a value's weight underflows to exactly 0 in double precision.
_MAX_LOOKBACK = math.ceil(math.log(math.ulp(0.0), DECAY_FACTOR)) + 10

_GRID_DAY_KEYS = ["grid_id", "period_date"]
_STATES = ("bias", "spread")


def correct_forecast_bias(readings: DataFrame) -> DataFrame:
    """Add the smoothed prior error to each forecast, and report the smoothed absolute error as its uncertainty.

    Only readings with a valid forecast and actual are included. Both states start at 0 and do not decay over
    time gaps. No row depends on its own actual or a later one.
    """
    day_window = Window.partitionBy(*_GRID_DAY_KEYS).orderBy("period_from")
    position = F.col("position")
    # Divide out the decay since midnight so that values can be summed first and decayed together afterwards.
    weighted_error = (1 - DECAY_FACTOR) * F.col("error") / _decay(position)
    errors = (
        get_valid_forecast_errors(readings)
        # Otherwise the join below would infer this filter on one side only, preventing shuffle exchange reuse.
        .filter(F.col("period_date").isNotNull())
        .withColumn("position", F.row_number().over(day_window))
        .withColumns({"bias": weighted_error, "spread": F.abs(weighted_error)})
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_state(name: str) -> Column:
        intraday_sum = F.coalesce(F.sum(name).over(preceding_window), F.lit(0.0))
        return (F.col(f"opening_{name}") + intraday_sum) * _decay(position - 1)

    return errors.join(_compute_day_start_states(errors), _GRID_DAY_KEYS).select(
        "grid_id",
        "period_from",
        (F.col("forecast_intensity") + compute_state("bias")).alias(
            "corrected_forecast"
        ),
        compute_state("spread").alias("expected_abs_error"),
    )


def _compute_day_start_states(errors: DataFrame) -> DataFrame:
    """Compute the start-of-day states by summing the decayed contributions of all earlier days."""
    daily_aggs = errors.groupBy(*_GRID_DAY_KEYS).agg(
        F.count("*").alias("readings"), *(F.sum(name).alias(name) for name in _STATES)
    )
    grid_window = Window.partitionBy("grid_id")
    start_offset = F.sum("readings").over(grid_window.orderBy("period_date")) - F.col(
        "readings"
    )
    prior_days = F.collect_list(F.struct("start", *_STATES)).over(
        grid_window.orderBy("start").rangeBetween(-_MAX_LOOKBACK, -1)
    )

    def compute_start_state(name: str) -> Column:
        return F.aggregate(
            "remembered",
            F.lit(0.0),
            lambda acc, day: acc + day[name] * _decay(F.col("start") - day["start"]),
        )

    return (
        daily_aggs.withColumn("start", start_offset)
        .withColumn("remembered", prior_days)
        .select(
            *_GRID_DAY_KEYS,
            *(compute_start_state(name).alias(f"opening_{name}") for name in _STATES),
        )
    )


def _decay(num_readings: Column) -> Column:
    return F.pow(F.lit(DECAY_FACTOR), num_readings)
