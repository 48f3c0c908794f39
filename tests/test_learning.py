"""Model tests covering holdout accuracy, data leakage and solver correctness against brute force."""

from __future__ import annotations

from datetime import date
from itertools import product
from math import pi, sin
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.domain import GENERATION, INDEX_LABELS, INTENSITY, REGIONAL
from gridmart.learning.anomalies import UNSCORED_REASON, score_days
from gridmart.learning.forecasting import correct_forecasts, predict_day_ahead
from gridmart.learning.labels import predict_labels
from gridmart.learning.solvers import solve_non_negative_ridge
from gridmart.operators.conform import conform_all
from gridmart.operators.readings import combine_readings, pivot_period_mixes
from gridmart.queries import conformed
from gridmart.queries.definitions import get_definition
from gridmart.queries.learning import training
from gridmart.queries.learning.training import TRAINING_CUTOFF
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    DAY,
    slot_timestamp,
    national,
    raw_tables,
    regional,
    values,
)
from tests.support.session import get_shared_tables_path

LONG_AGO = date(2000, 1, 1)


@pytest.fixture(params=["shared", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_shared_tables_path("sf0.1")


def error_ratio(predictions_pdf, baseline_column):
    valid_pdf = predictions_pdf[predictions_pdf.actual_intensity.between(0, 1000)]
    mean_abs_errors = [
        (valid_pdf[name] - valid_pdf.actual_intensity).abs().mean()
        for name in ("predicted_actual", baseline_column)
    ]
    assert len(valid_pdf) > 1000
    return mean_abs_errors[0] / mean_abs_errors[1]


@pytest.mark.parametrize("scale, day_ahead_limit", [("sf0.01", 1.1), ("sf0.1", 0.95)])
def test_accuracy_on_held_out_days(spark, scale, day_ahead_limit):
    data_dir = get_shared_tables_path(scale)
    assert (
        error_ratio(
            training.learn_forecast_correction(spark, data_dir).toPandas(),
            "forecast_intensity",
        )
        <= 0.8
    )
    day_ahead_pdf = training.learn_day_ahead_intensity(spark, data_dir).toPandas()
    assert error_ratio(day_ahead_pdf, "previous_actual") <= day_ahead_limit
    labels_pdf = (
        training.learn_index_labels(spark, data_dir)
        .where(F.col("given_index").isin(*INDEX_LABELS))
        .toPandas()
    )
    assert (labels_pdf.given_index == labels_pdf.predicted_index).mean() >= 0.95


def test_day_ahead_model_beats_baseline_at_earlier_cutoff(spark):
    predictions_df = training.learn_day_ahead_intensity(
        spark, get_shared_tables_path("sf0.1"), date(2026, 3, 10)
    )
    assert (
        error_ratio(
            predictions_df.where("period_from < '2026-03-17'").toPandas(),
            "previous_actual",
        )
        <= 0.95
    )


def test_every_eligible_reading_has_valid_prediction(spark, odd_dir):
    readings_pdf = (
        run_sql(get_definition("national_readings"), odd_dir)
        .to_pandas()
        .set_index(["grid_id", "period_from"])
    )
    has_forecast = readings_pdf.forecast.between(0, 1000)
    has_actual = readings_pdf.actual.between(0, 1000)
    next_day_keys = [
        (grid_id, period + np.timedelta64(1, "D"))
        for grid_id, period in readings_pdf.index[has_actual]
    ]
    is_in_range = F.col("predicted_actual").between(0, 1000)
    for query, is_eligible, is_valid in [
        (training.learn_forecast_correction, has_forecast, is_in_range),
        (
            training.learn_day_ahead_intensity,
            readings_pdf.index.isin(next_day_keys),
            is_in_range,
        ),
        (
            training.learn_index_labels,
            has_forecast | has_actual,
            F.col("predicted_index").isin(*INDEX_LABELS),
        ),
    ]:
        for cutoff in (TRAINING_CUTOFF, LONG_AGO):
            expected_keys = sorted(
                readings_pdf.index[is_eligible & (readings_pdf.period_date >= cutoff)]
            )
            result_df = query(spark, odd_dir, cutoff).withColumn("is_sound", is_valid)
            assert values(result_df, "grid_id", "period_from", "is_sound") == [
                (*key, True) for key in expected_keys
            ]


@pytest.mark.parametrize(
    "predict, hidden_from",
    [
        (
            correct_forecasts,
            {"actual_intensity": TRAINING_CUTOFF, "intensity_index": TRAINING_CUTOFF},
        ),
        (predict_labels, {"intensity_index": TRAINING_CUTOFF}),
        (
            lambda df, cutoff, scratch: predict_day_ahead(df, cutoff),
            {
                "actual_intensity": DAY,
                "forecast_intensity": LONG_AGO,
                "intensity_index": LONG_AGO,
            },
        ),
    ],
)
def test_predictions_have_no_data_leakage(spark, scratch, predict, hidden_from):
    readings_df = conformed.national(spark, get_shared_tables_path("sf0.01"))
    masked_columns = {
        name: F.when(F.col("from_text") < str(day), F.col(name))
        for name, day in hidden_from.items()
    }

    def collect_predictions(df):
        result_df = predict(df, TRAINING_CUTOFF, scratch).where(
            F.col("period_from").cast("date") <= DAY
        )
        return result_df.select(
            "grid_id", "period_from", result_df.columns[-1]
        ).toArrow()

    assert_same_rows(
        collect_predictions(readings_df.withColumns(masked_columns)),
        collect_predictions(readings_df),
    )


def test_corrects_bias_per_grid_despite_invalid_readings(scratch):
    def forecast_bias(grid_id, slot):
        return 20 * grid_id + round(10 * sin(slot * pi / 24))

    rows = [
        national(
            slot_timestamp(slot),
            200 + slot % 7,
            200 + slot % 7 + forecast_bias(grid_id, slot),
            grid_id=grid_id,
        )
        for grid_id, slot in product((-1, 2), range(-1000, 48))
    ]
    invalid_readings = [(200, 0), (9999, 200), (200, -1), (None, 5)]
    rows += [
        national(slot_timestamp(-100 - slot), *reading)
        for slot, reading in enumerate(invalid_readings)
    ]
    result_pdf = correct_forecasts(
        conform_all(raw_tables(rows))[INTENSITY], DAY, scratch
    ).toPandas()
    assert (
        len(result_pdf) == 96
        and (result_pdf.predicted_actual - result_pdf.actual_intensity).abs().max()
        < 1.5
    )


def test_day_ahead_historical_mean_uses_only_recent_weeks(spark):
    history = [
        national(slot_timestamp(-48 * days_ago), actual=900 if days_ago > 84 else 100)
        for days_ago in range(2, 120)
    ]
    edge_case_rows = [
        national(slot_timestamp(-48 * 3), actual=9999),
        national(slot_timestamp(-48 * 4), actual=None),
        national(slot_timestamp(-48.5), actual=0),
    ]
    rows = [
        *history,
        *edge_case_rows,
        national(slot_timestamp(-48), actual=182),
        national(slot_timestamp(0), actual=None),
    ]
    result_df = predict_day_ahead(
        conform_all(raw_tables(rows))[INTENSITY], LONG_AGO
    ).where("actual_intensity is null")
    historical_mean = (81 * 100 + 182) / 82
    assert values(result_df, "previous_actual", "predicted_actual")[-1] == (
        182,
        (182 + historical_mean) / 2,
    )


def test_labels_use_per_grid_thresholds_with_global_fallback_for_new_grids(scratch):
    history = [
        national(
            slot_timestamp(-200 - value),
            actual=value,
            intensity_index=INDEX_LABELS[min(value // bin_width, 4)],
            grid_id=grid_id,
        )
        for grid_id, bin_width in ((1, 100), (2, 100), (3, 50))
        for value in range(0, 500, 5)
    ]
    new_rows = [
        national(slot_timestamp(0), 170, None, intensity_index="hgih", grid_id=grid_id)
        for grid_id in (1, 3, 4)
    ]
    labels_df = predict_labels(
        conform_all(raw_tables(history + new_rows))[INTENSITY], TRAINING_CUTOFF, scratch
    )
    assert values(labels_df, "grid_id", "predicted_index") == [
        (1, "low"),
        (3, "high"),
        (4, "low"),
    ]


@pytest.mark.parametrize("seed", range(40))
def test_non_negative_solver_matches_brute_force_active_set_search(seed):
    rng = np.random.default_rng(seed)
    shares = rng.random((rng.integers(1, 12), 6)) * rng.integers(0, 2, 6)
    shares[:, 1] = shares[:, 0]
    gram = shares.T @ shares
    moments = shares.T @ rng.normal(100, 300, len(shares))

    candidates = []
    for free_indices in map(np.flatnonzero, product([0, 1], repeat=6)):
        candidates.append(np.zeros(6))
        candidates[-1][free_indices] = np.linalg.solve(
            (gram + 0.001 * np.eye(6))[np.ix_(free_indices, free_indices)],
            moments[free_indices],
        )
    optimum = max(
        (factors for factors in candidates if factors.min() >= 0), key=moments.dot
    )
    assert solve_non_negative_ridge(gram, moments, 0.001) == pytest.approx(
        optimum, abs=1e-4
    )


def test_emission_factors_match_constrained_optimum(spark, data_dir):
    fitted_pdf = (
        training.fit_emission_factors(spark, data_dir)
        .toPandas()
        .set_index(["grid_id", "fuel_type"])
        .sort_index()
    )
    observations_pdf = run_sql(get_definition("mix_observations"), data_dir).to_pandas()
    assert list(fitted_pdf.index) == sorted(
        set(zip(observations_pdf.grid_id, observations_pdf.fuel_type))
    )
    for grid_id, grid_pdf in observations_pdf.groupby("grid_id"):
        shares = (
            grid_pdf.pivot(
                index=["period_from", "actual"], columns="fuel_type", values="percent"
            ).fillna(0)
            / 100
        )
        factors = fitted_pdf.loc[grid_id].factor
        residuals = shares @ factors - shares.index.get_level_values("actual")
        gradient = shares.T @ residuals + 0.001 * factors
        assert (fitted_pdf.loc[grid_id].observations == len(shares)).all() and (
            factors >= 0
        ).all()
        # The distance to the optimum is at most the projected gradient norm divided by the ridge penalty.
        assert (
            np.linalg.norm(gradient.where((factors > 0) | (gradient < 0), 0)) / 0.001
            < 0.01
        )


def test_flags_only_anomalous_days_with_expected_signal(scratch):
    anomaly_injectors = {
        "far_above_usual": lambda slot, gas: {
            "gas": gas + 55,
            "forecast": 9 * (gas + 55),
        },
        "far_below_usual": lambda slot, gas: {"gas": gas / 8, "forecast": 9 * gas / 8},
        "too_high_for_mix": lambda slot, gas: {"gas": gas / 20},
        "too_low_for_mix": lambda slot, gas: {"gas": gas + 55},
        "stuck_intensity": lambda slot, gas: {"forecast": 180},
        "intensity_jump": lambda slot, gas: {"forecast": 900} if slot == 20 else {},
        "frozen_mix": lambda slot, gas: {"gas": 20.0, "solar": 0.0},
        "solar_all_night": lambda slot, gas: {"solar": 5.0},
        "intensity_against_fossil": lambda slot, gas: {"forecast": 9 * (40 - gas)},
    }
    injected_anomalies = {
        (region_id, 0): name
        for region_id, name in enumerate(anomaly_injectors, start=1)
    }
    rng, rows = Random(0), []
    for region_id, day, slot in product(range(1, 16), range(5), range(48)):
        # Regions 10 to 15 have no anomalies and range from very low to very high carbon intensity.
        gas = (20 if region_id < 10 else 11 * region_id - 108) * (
            1 + 0.4 * sin(slot / 4 + day)
        ) + rng.gauss(0, 0.1)
        reading = {
            "forecast": 9 * gas,
            "gas": gas,
            "solar": max(0.0, 10 * sin((slot - 12) * pi / 24)),
        }
        reading |= (
            anomaly_injectors[injected_anomalies[region_id, day]](slot, gas)
            if (region_id, day) in injected_anomalies
            else {}
        )
        shares = {
            "gas": reading["gas"],
            "solar": reading["solar"],
            "wind": 100 - reading["gas"] - reading["solar"],
        }
        overrides = {"regionid": region_id, "forecast": round(reading["forecast"])}
        rows += [
            regional(slot_timestamp(48 * day + slot), fuel, share, **overrides)
            for fuel, share in shares.items()
        ]

    tables = conform_all(raw_tables([], [], rows))
    readings_df = combine_readings(tables[INTENSITY], tables[REGIONAL])
    scores_df = score_days(
        readings_df, pivot_period_mixes(tables[GENERATION], tables[REGIONAL]), scratch
    )
    flagged = values(
        scores_df.where("needs_review"), "region_id", "period_date", "main_signal"
    )
    assert flagged == [
        (region_id, DAY, name) for (region_id, _), name in injected_anomalies.items()
    ]


def test_every_day_has_one_finite_anomaly_score_or_is_marked_unscored(spark, data_dir):
    scores_pdf = training.learn_feed_anomalies(spark, data_dir).toPandas()
    assert not scores_pdf.duplicated(["grid_id", "region_id", "period_date"]).any()
    is_unscored = scores_pdf.main_signal == UNSCORED_REASON
    assert (
        is_unscored[scores_pdf.periods_count < 12].all()
        and scores_pdf.anomaly_score[is_unscored].isna().all()
        and is_unscored.any()
    )
    assert (
        np.isfinite(scores_pdf.anomaly_score[~is_unscored]).all()
        and scores_pdf.needs_review.eq(True).mean() < 0.1
    )
