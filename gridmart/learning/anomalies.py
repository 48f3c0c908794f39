"""Detect days that pass all declared data quality checks but are outliers relative to the grid's other days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.analytics.mixes import CATEGORY_SHARES
from gridmart.domain import PERIOD_MINUTES, PERIODS_PER_DAY
from gridmart.functions.numbers import valid_intensity_or_null
from gridmart.functions.periods import to_epoch_minute
from gridmart.learning.regression import LinearModel
from gridmart.operators.checks import is_complete_mix
from gridmart.operators.frames import join_lookup
from gridmart.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    sum_non_null,
)
from gridmart.sources.scratch import Scratch


@dataclass(frozen=True)
class Signal:
    """An anomaly signal: a daily feature that is too high (``direction`` 1) or too low (-1).

    ``min_spread`` prevents noise in a low-variance feature from producing a high score.
    """

    feature: str
    direction: int
    min_spread: float


SIGNALS = {
    "far_above_usual": Signal("against_history", 1, 0.2),
    "far_below_usual": Signal("against_history", -1, 0.2),
    "too_high_for_mix": Signal("against_mix", 1, 0.15),
    "too_low_for_mix": Signal("against_mix", -1, 0.15),
    "stuck_intensity": Signal("unchanged_share", 1, 0.05),
    "intensity_jump": Signal("log_largest_step", 1, 0.25),
    "frozen_mix": Signal("frozen_share", 1, 0.05),
    "solar_all_night": Signal("least_solar", 1, 0.25),
    "intensity_against_fossil": Signal("fossil_correlation", -1, 0.2),
}
REVIEW_THRESHOLD = 5.0
UNSCORED_REASON = "too_few_readings"

_FEATURES = list(dict.fromkeys(signal.feature for signal in SIGNALS.values()))
_MIN_PERIODS = PERIODS_PER_DAY // 4
_MIN_HISTORY_DAYS = 5
_MIN_BASELINE_DAYS = 20
# Below this intensity, whole-gram precision is too coarse for meaningful ratios or half-hourly deltas.
_LOW_INTENSITY = 40
# A day is an inlier if its mean intensity is within a factor of about 1.5 of the value predicted from its mix.
_EXPLAINED_LOG_RATIO = 0.4
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def score_days(readings: DataFrame, mixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute an ``anomaly_score``, the top `SIGNALS` entry and a review flag for each series and day.

    The score is the largest robust z-score of any feature, measured from its median in the signal's direction.
    Quartiles are estimated per grid, falling back to global quartiles for grids with few days, and are robust
    to a minority of anomalous days. A day with too few readings to compute any feature gets a null score
    and the signal `UNSCORED_REASON`.
    """
    daily_df = _add_level_log_ratios(
        scratch.keep(_build_daily_features(readings, mixes))
    )
    quartiles = {
        name: F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in _FEATURES
    }
    global_quartiles = daily_df.agg(
        *(expr.alias(name) for name, expr in quartiles.items())
    ).first()
    grid_quartiles_df = scratch.keep(
        daily_df.groupBy("grid_id").agg(
            *(
                F.when(F.count(name) >= _MIN_BASELINE_DAYS, quartiles[name]).alias(
                    f"usual_{name}"
                )
                for name in _FEATURES
            )
        )
    )

    def score_signal(name: str, signal: Signal) -> Column:
        baseline = F.coalesce(
            f"usual_{signal.feature}", F.lit(global_quartiles[signal.feature])
        )
        robust_std = F.greatest(
            (baseline[2] - baseline[0]) / _NORMAL_IQR, F.lit(signal.min_spread)
        )
        z_score = (F.col(signal.feature) - baseline[1]) * signal.direction / robust_std
        return F.when(
            z_score > 0, F.struct(z_score.alias("score"), F.lit(name).alias("signal"))
        )

    has_features = F.coalesce(*_FEATURES).isNotNull()
    score = F.when(has_features, F.coalesce("worst.score", F.lit(0.0)))
    return (
        join_lookup(daily_df, grid_quartiles_df, ["grid_id"], "left")
        .withColumn(
            "worst",
            F.greatest(
                *(score_signal(name, signal) for name, signal in SIGNALS.items())
            ),
        )
        .select(
            *SERIES_DAY_KEY,
            "periods_count",
            score.alias("anomaly_score"),
            F.when(has_features, F.col("worst.signal"))
            .otherwise(UNSCORED_REASON)
            .alias("main_signal"),
            (score >= REVIEW_THRESHOLD).alias("needs_review"),
        )
    )


def _add_level_log_ratios(daily_df: DataFrame) -> DataFrame:
    """Add log ratios of each day's mean intensity to its series median and to a prediction from its mix.

    The mix model is pooled across all grids. Outliers bias the fit, so it is iteratively refitted on inliers.
    """
    level = F.col("level")

    def log_ratio(expected: Column) -> Column:
        return F.log(level + _LOW_INTENSITY) - F.log(expected + _LOW_INTENSITY)

    model = LinearModel(list(CATEGORY_SHARES), "level", penalty=10.0)
    is_inlier = level.isNotNull()
    for _ in range(3):
        mix_log_ratio = log_ratio(
            model.predict(
                F.lit(model.fit_pooled(model.sums(daily_df.filter(is_inlier))))
            )
        )
        is_inlier = F.abs(mix_log_ratio) < _EXPLAINED_LOG_RATIO

    window = Window.partitionBy(*SERIES_KEY)
    median_level = F.when(
        F.count(level).over(window) >= _MIN_HISTORY_DAYS, F.median(level).over(window)
    )
    return daily_df.withColumns(
        {"against_history": log_ratio(median_level), "against_mix": mix_log_ratio}
    )


def _build_daily_features(readings: DataFrame, mixes: DataFrame) -> DataFrame:
    """Build daily features per series, ignoring invalid forecasts and incomplete mixes (reported by other checks)."""
    forecasts_df = readings.select(
        *READING_KEY, valid_intensity_or_null("forecast_intensity").alias("forecast")
    )
    categories = [
        sum_non_null(map(F.col, fuels)).alias(name)
        for name, fuels in CATEGORY_SHARES.items()
    ]
    shares_df = mixes.select(
        *READING_KEY,
        F.when(is_complete_mix(), F.struct(*categories, "solar_pct")).alias("mix"),
    )

    forecast = F.col("forecast")
    mix = F.col("mix")
    fossil = F.col("mix.fossil_pct")
    window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("period_from")
    is_adjacent = (
        to_epoch_minute("period_from")
        - to_epoch_minute(F.lag("period_from").over(window))
        == PERIOD_MINUTES
    )
    periods_df = (
        forecasts_df.join(shares_df, list(READING_KEY), "full")
        .withColumn("period_date", F.col("period_from").cast("date"))
        .withColumns(
            {
                "step": F.when(
                    is_adjacent, F.abs(forecast - F.lag(forecast).over(window))
                ),
                "is_frozen": F.when(is_adjacent, mix == F.lag(mix).over(window)),
            }
        )
    )

    corr_denom = F.sqrt(F.regr_sxx(forecast, fossil) * F.regr_syy(forecast, fossil))
    has_enough_steps = F.count("step") >= _MIN_PERIODS
    should_check_stuck = (F.avg(forecast) >= _LOW_INTENSITY) | (F.max("step") == 0)
    features = {
        "level": F.when(has_enough_steps, F.avg(forecast)),
        **{
            name: F.avg(F.when(forecast.isNotNull(), mix[name]))
            for name in CATEGORY_SHARES
        },
        "unchanged_share": F.when(
            has_enough_steps & should_check_stuck,
            F.avg((F.col("step") == 0).cast("int")),
        ),
        "log_largest_step": F.when(has_enough_steps, F.log1p(F.max("step"))),
        "frozen_share": F.when(
            F.count("is_frozen") >= _MIN_PERIODS, F.avg(F.col("is_frozen").cast("int"))
        ),
        # Require a nearly complete day to ensure that night-time periods are included.
        "least_solar": F.when(
            F.count("mix.solar_pct") >= PERIODS_PER_DAY - 6, F.min("mix.solar_pct")
        ),
        "fossil_correlation": F.when(
            F.regr_count(forecast, fossil) >= _MIN_PERIODS,
            F.try_divide(F.regr_sxy(forecast, fossil), corr_denom),
        ),
    }
    return periods_df.groupBy(*SERIES_DAY_KEY).agg(
        F.count("*").alias("periods_count"),
        *(expr.alias(name) for name, expr in features.items()),
    )
