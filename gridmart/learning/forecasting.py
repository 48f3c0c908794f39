"""Two ways to predict the measured intensity: by correcting the published forecast, and without it."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import MAX_INTENSITY, MIN_INTENSITY, MINUTES_PER_DAY, DateRange
from gridmart.functions.numbers import (
    clamp,
    valid_intensity_or_null,
    is_valid_intensity,
)
from gridmart.functions.periods import is_weekend, minute_of_day
from gridmart.learning.regression import LinearModel
from gridmart.operators.frames import join_lookup
from gridmart.operators.readings import national_readings
from gridmart.sources.scratch import Scratch

# How many readings' worth of weight the model of all grids has in a grid's own.
_POOLED_WEIGHT = 20.0

# The usual intensity of a time of day is its mean over this many days.
_HISTORY_DAYS = 84

# A day's half hours share their weather, so it takes weeks of them to move far from the starting point.
_BASELINE_WEIGHT = 10_000.0


def correct_forecasts(national: DataFrame, cutoff: date, scratch: Scratch) -> DataFrame:
    """Learn each grid's forecast error before ``cutoff``, and predict the actuals from then on.

    The error is modelled from the forecast's level, the time of day and the kind of day. A grid without
    history gets the model of all grids. An actual of exactly 0 is a meter that dropped out, and teaches
    nothing about the forecast.
    """
    forecast = F.col("forecast_intensity")
    actual = F.col("actual_intensity")
    angle = minute_of_day("period_from") * (2 * math.pi / MINUTES_PER_DAY)
    features = {
        "constant": F.lit(1.0),
        "level": forecast / 100,
        "weekend": is_weekend("period_date").cast("int"),
        **{
            f"{wave.__name__}_{cycles}": wave(angle * cycles)
            for cycles in (1, 2)
            for wave in (F.sin, F.cos)
        },
    }
    model = LinearModel(list(features), "error", _POOLED_WEIGHT)
    past, new = (
        national_readings(national, days)
        .filter(is_valid_intensity(forecast))
        .withColumns(features)
        for days in (DateRange.before(cutoff), DateRange(cutoff))
    )

    training = past.filter(valid_intensity_or_null(actual) > 0).withColumn(
        "error", actual - forecast
    )
    sums = scratch.keep(model.sums(training, "grid_id"))
    pooled = model.fit_pooled(sums)
    own = scratch.keep(sums.select("grid_id", model.fit_each(pooled).alias("weights")))

    prediction = forecast + model.predict(F.coalesce("weights", F.lit(pooled)))
    return join_lookup(new, own, ["grid_id"], "left").select(
        "grid_id", "period_from", forecast, actual, _clamp_prediction(prediction)
    )


def predict_day_ahead(national: DataFrame, cutoff: date) -> DataFrame:
    """Predict the actuals from ``cutoff`` on from measurements that are at least 24 hours old.

    The starting point lies halfway between yesterday's actual and the usual one for that time of day. What
    is learned, from all grids together, is how much of yesterday's departure lasts and what a weekend
    changes. Weights per grid did worse on held-out days. Readings without an actual a day before get no row.
    """
    previous = F.col("previous_actual")
    usual = F.col("usual")

    def weekend_effect(day: Column) -> Column:
        return (is_weekend(day).cast("int") - F.col("usual_weekend")) * usual / 100

    start = (previous + usual) / 2
    features = {
        "departure": (previous - usual) / 100,
        "weekend": weekend_effect(F.col("period_date")),
        "after_weekend": weekend_effect(F.date_sub("period_date", 1)),
    }
    model = LinearModel(list(features), "miss", _BASELINE_WEIGHT)
    past, recent = (
        _add_lag_features(national_readings(national, days)).withColumns(features)
        for days in (
            DateRange.before(cutoff),
            DateRange(cutoff - timedelta(days=_HISTORY_DAYS)),
        )
    )

    training = past.filter(is_valid_intensity("actual_intensity")).withColumn(
        "miss", F.col("actual_intensity") - start
    )
    prediction = start + model.predict(F.lit(model.fit_pooled(model.sums(training))))
    return recent.filter(F.col("period_date") >= cutoff).select(
        "grid_id",
        "period_from",
        previous,
        "actual_intensity",
        _clamp_prediction(prediction),
    )


def _add_lag_features(readings: DataFrame) -> DataFrame:
    """The readings that have a ``previous_actual``, with the ``usual`` one and the share of weekends in it."""
    measured = valid_intensity_or_null("actual_intensity")
    same_time = Window.partitionBy("grid_id", "minute").orderBy("day_no")
    to_yesterday, too_old = (
        same_time.rangeBetween(Window.unboundedPreceding, -1 - age)
        for age in (0, _HISTORY_DAYS)
    )

    def recent_mean(value: Column) -> Column:
        """A difference of running totals, since a sliding frame is added up anew for every row."""
        parts = (F.sum(value), F.count(value))
        total, count = (
            part.over(to_yesterday) - F.coalesce(part.over(too_old), F.lit(0))
            for part in parts
        )
        return F.try_divide(total, count)

    is_next_day = F.col("day_no") - F.lag("day_no").over(same_time) == 1
    earlier = {
        "previous_actual": F.when(is_next_day, F.lag(measured).over(same_time)),
        "usual": recent_mean(measured),
        "usual_weekend": recent_mean(
            F.when(measured.isNotNull(), is_weekend("period_date").cast("int"))
        ),
    }
    placed = readings.withColumns(
        {"minute": minute_of_day("period_from"), "day_no": F.unix_date("period_date")}
    )
    return placed.withColumns(earlier).filter(F.col("previous_actual").isNotNull())


def _clamp_prediction(prediction: Column) -> Column:
    return clamp(prediction, MIN_INTENSITY, MAX_INTENSITY).alias("predicted_actual")
