"""Estimate per-fuel emission factors (gCO2/kWh) from each grid's actual intensity and generation mix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.numbers import is_valid_intensity, nan_to_null
from gridmart.learning.solvers import solve_non_negative_ridge
from gridmart.operators.readings import (
    NATIONAL_READING_KEY,
    get_latest_records,
    union_mix_rows,
)

# A mix is complete if the sum of its percentages is within these bounds.
_COMPLETE_MIX_BOUNDS = (98.95, 101.05)


def fit_factors(
    readings: DataFrame, generation: DataFrame, penalty: float = 0.001
) -> DataFrame:
    """Fit a non-negative emission factor per grid and fuel by regressing actual intensity on fuel shares.

    The small ridge ``penalty`` ensures a unique solution when fuels are collinear or unused. Each grid and
    month is reduced to its normal equations separately, so the task that solves a grid only receives
    those, with one fuel-by-fuel matrix per month.
    """

    def build_normal_equations(observations: pa.Table) -> pa.Table:
        mixes = observations["mix"].combine_chunks()
        entries = mixes.flatten()
        fuels = entries.field("fuel_type").dictionary_encode()
        shares = np.zeros((len(mixes), len(fuels.dictionary)))
        shares[mixes.value_parent_indices(), fuels.indices] = (
            entries.field("share").to_numpy() / 100
        )
        return pa.table(
            {
                "grid_id": observations["grid_id"][:1],
                "observations": [len(mixes)],
                "fuels": [fuels.dictionary.to_pylist()],
                "gram": [(shares.T @ shares).ravel()],
                "moments": [shares.T @ observations["actual_intensity"].to_numpy()],
            }
        )

    def solve_grid(monthly_equations: pa.Table) -> pa.Table:
        fuels = sorted(
            {
                fuel
                for month_fuels in monthly_equations["fuels"].to_pylist()
                for fuel in month_fuels
            }
        )
        fuel_to_index = {fuel: i for i, fuel in enumerate(fuels)}
        gram = np.zeros((len(fuels), len(fuels)))
        moments = np.zeros(len(fuels))
        for month in monthly_equations.to_pylist():
            indices = [fuel_to_index[fuel] for fuel in month["fuels"]]
            gram[np.ix_(indices, indices)] += np.reshape(
                month["gram"], (len(indices), len(indices))
            )
            moments[indices] += month["moments"]
        return pa.table(
            {
                "grid_id": pa.repeat(monthly_equations["grid_id"][0], len(fuels)),
                "fuel_type": fuels,
                "observations": [sum(monthly_equations["observations"].to_pylist())]
                * len(fuels),
                "factor": solve_non_negative_ridge(gram, moments, penalty),
            }
        )

    schema = "grid_id bigint, observations bigint, fuels array<string>, gram array<double>, moments array<double>"
    return (
        _build_observations(readings, generation)
        .groupBy("grid_id", "month")
        .applyInArrow(build_normal_equations, schema)
        .groupBy("grid_id")
        .applyInArrow(
            solve_grid,
            "grid_id bigint, fuel_type string, observations bigint, factor double",
        )
    )


def _build_observations(readings: DataFrame, generation: DataFrame) -> DataFrame:
    """Return periods with a valid actual intensity and a complete ``mix``. Missing shares are treated as 0."""
    period_key = list(NATIONAL_READING_KEY)
    share = F.coalesce(nan_to_null("fuel_percentage").cast("double"), F.lit(0.0))
    mixes_df = (
        get_latest_records(
            union_mix_rows(generation).withColumn("share", share),
            [*period_key, "fuel_type"],
            "share",
        )
        .groupBy(*period_key)
        .agg(
            F.collect_list(F.struct("fuel_type", "share")).alias("mix"),
            F.sum("share").alias("total"),
        )
        .filter(F.col("total").between(*_COMPLETE_MIX_BOUNDS))
    )
    joined_df = readings.filter(is_valid_intensity("actual_intensity")).join(
        mixes_df, period_key
    )
    return joined_df.select(
        "grid_id",
        F.trunc("period_date", "month").alias("month"),
        "actual_intensity",
        "mix",
    )
