"""Learn the intensity thresholds that separate the source's index labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.domain import INDEX_LABELS, MAX_INTENSITY, DateRange
from gridmart.functions.numbers import valid_intensity_or_null
from gridmart.operators.frames import join_lookup
from gridmart.operators.readings import national_readings
from gridmart.sources.scratch import Scratch

_LABEL_BOUNDARIES = range(len(INDEX_LABELS) - 1)
_UNREACHABLE_THRESHOLD = MAX_INTENSITY + 1.0

# A per-grid threshold overrides the global one if it correctly classifies at least this many more readings.
_MIN_EVIDENCE = 5


def predict_labels(national: DataFrame, cutoff: date, scratch: Scratch) -> DataFrame:
    """Fit four thresholds on valid labels before ``cutoff`` and classify readings from ``cutoff`` onwards.

    Labels are based on the actual intensity, falling back to the forecast. Each threshold maximizes the number
    of correctly classified training readings. Thresholds are global unless a per-grid one is clearly better.
    Training only needs counts per grid, label and valid intensity.
    """
    value = F.coalesce(
        valid_intensity_or_null("actual_intensity"),
        valid_intensity_or_null("forecast_intensity"),
    )
    train_df, scoring_df = (
        national_readings(national, date_range)
        .withColumn("value", value)
        .filter(value.isNotNull())
        for date_range in (DateRange.before(cutoff), DateRange(cutoff))
    )

    votes_df = scratch.keep(_count_boundary_votes(train_df))
    global_votes_df = votes_df.groupBy("step", "value").agg(
        F.sum("votes").alias("votes")
    )
    fitted_thresholds = {
        row.step: row.threshold
        for row in _find_best_thresholds(global_votes_df, ["step"]).collect()
    }
    global_thresholds = F.lit(
        [fitted_thresholds.get(i, _UNREACHABLE_THRESHOLD) for i in _LABEL_BOUNDARIES]
    )

    global_gain = F.sum(
        F.when(
            F.col("value") >= global_thresholds[F.col("step")], F.col("votes")
        ).otherwise(0)
    )
    grid_thresholds_df = scratch.keep(
        _find_best_thresholds(
            votes_df, ["grid_id", "step"], global_gain.alias("shared_gain")
        )
        .filter(F.col("gain") >= F.col("shared_gain") + _MIN_EVIDENCE)
        .groupBy("grid_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "threshold"))).alias(
                "thresholds"
            )
        )
    )

    conditions = [
        F.col("value") >= F.coalesce(F.col("thresholds")[i], global_thresholds[i])
        for i in _LABEL_BOUNDARIES
    ]
    label = F.lit(list(INDEX_LABELS))[
        sum(meets_threshold.cast("int") for meets_threshold in conditions)
    ]
    return join_lookup(scoring_df, grid_thresholds_df, ["grid_id"], "left").select(
        "grid_id",
        "period_from",
        F.col("intensity_index").alias("given_index"),
        label.alias("predicted_index"),
    )


def _count_boundary_votes(df: DataFrame) -> DataFrame:
    """Count readings labelled above each label boundary minus those below it, per grid and intensity."""
    label = F.col("intensity_index")
    margins = [
        F.sum(F.when(label.isin(*INDEX_LABELS[i + 1 :]), 1).otherwise(-1))
        for i in _LABEL_BOUNDARIES
    ]
    margins_df = (
        df.filter(label.isin(*INDEX_LABELS))
        .groupBy("grid_id", "value")
        .agg(F.array(*margins).alias("steps"))
    )
    return margins_df.select(
        "grid_id", "value", F.posexplode("steps").alias("step", "votes")
    )


def _find_best_thresholds(
    votes_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Find the ``threshold``, midway between observed values, that maximizes ``gain`` (the votes at or above it)."""
    window = Window.partitionBy(*keys).orderBy(F.col("value").desc())
    candidate = F.struct(
        F.sum("votes").over(window).alias("gain"),
        (
            (F.col("value") + F.lead("value", default=-MAX_INTENSITY).over(window)) / 2
        ).alias("threshold"),
    )
    fallback = F.struct(
        F.lit(0).cast("bigint").alias("gain"),
        F.lit(_UNREACHABLE_THRESHOLD).alias("threshold"),
    )
    return (
        votes_df.withColumn("candidate", candidate)
        .groupBy(*keys)
        .agg(F.greatest(F.max("candidate"), fallback).alias("best"), *extra_aggs)
        .select("*", "best.*")
    )
