"""Model dependencies, and the rules for which models a failed test blocks from release."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.operators.data_tests import Models
from gridmart.operators.frames import union_all
from gridmart.operators.subsets import GridSplit
from gridmart.sources.scratch import Scratch

DIMENSIONS = ("dim_date", "dim_fuel", "dim_region")
INTENSITY_FACT, GENERATION_FACT = FACTS = (
    "fct_half_hourly_intensity",
    "fct_half_hourly_generation",
)
MARTS = ("mart_daily_intensity", "mart_forecast_accuracy", "mart_daily_generation_mix")

# The direct upstream models that each model derives its values from.
PARENTS = {
    "stg_national_intensity": ("raw_national_intensity",),
    "stg_generation": ("raw_generation",),
    "stg_regional": ("raw_regional",),
    "dim_fuel": ("stg_generation", "stg_regional"),
    "dim_region": ("stg_regional",),
    INTENSITY_FACT: (
        "stg_national_intensity",
        "stg_regional",
        "dim_date",
        "dim_region",
    ),
    GENERATION_FACT: ("stg_generation", "stg_regional", *DIMENSIONS),
    "mart_daily_intensity": (INTENSITY_FACT,),
    "mart_forecast_accuracy": (INTENSITY_FACT,),
    "mart_daily_generation_mix": (GENERATION_FACT,),
}


def get_upstream_models(model: str) -> set[str]:
    """Return a model's direct and transitive dependencies."""
    return {
        ancestor
        for parent in PARENTS.get(model, ())
        for ancestor in (parent, *get_upstream_models(parent))
    }


def get_blocking_models(*models: str) -> list[str]:
    """Return the models whose test failures block any of the given models. A mart's own tests also block it."""
    return sorted(
        {blocker for model in models for blocker in get_upstream_models(model)}
        | (set(models) & set(MARTS))
    )


@dataclass(frozen=True)
class ReleaseDecision:
    """The grids whose new rows are ``released`` for each model. All other grids retain their previous rows."""

    grids: DataFrame
    released: Mapping[str, GridSplit]
    held_grids: int

    @staticmethod
    def of(
        failures_df: DataFrame,
        built_df: DataFrame,
        previous_df: DataFrame,
        scratch: Scratch,
    ) -> ReleaseDecision:
        """Decide which models to release for each grid in ``built_df``.

        Nothing is released for grids found only in ``previous_df``. A failure in a model shared by all grids, such as
        the date dimension, applies to every grid.
        """
        shared_failures = (
            failures_df.filter(F.col("grid_id").isNull())
            .agg(F.collect_set("model"))
            .scalar()
        )
        grid_dfs = [
            built_df.select("grid_id", F.lit(True).alias("is_built")),
            previous_df.select("grid_id"),
        ]
        grids_df = scratch.keep(
            union_all([*grid_dfs, failures_df.filter(F.col("grid_id").isNotNull())])
            .groupBy("grid_id")
            .agg(
                F.collect_set("model").alias("failed"),
                (F.count("is_built") > 0).alias("is_built"),
            )
            .withColumn("failed", F.concat("failed", shared_failures))
        )
        is_built = F.col("is_built")
        is_released = {
            model: is_built & ~_is_blocked(model)
            for model in ("dim_region", *FACTS, *MARTS)
        }
        conditions = [
            F.lit(True),
            is_built & _is_blocked(*MARTS),
            *is_released.values(),
        ]
        total_grids, held_grids, *released_counts = grids_df.agg(
            *map(F.count_if, conditions)
        ).first()
        released = {
            model: GridSplit(grids_df, is_released[model], n, total_grids - n)
            for model, n in zip(is_released, released_counts)
        }
        return ReleaseDecision(grids_df, released, held_grids)

    def release(
        self, model: str, candidate_df: DataFrame, previous_df: DataFrame
    ) -> DataFrame:
        """Return the candidate rows for released grids and the previous rows for all other grids."""
        if model not in self.released:
            # Upsert shared dimensions: rows retained in other tables may still reference their previous rows.
            return union_all(
                [
                    candidate_df,
                    previous_df.join(
                        candidate_df, candidate_df.columns[0], "left_anti"
                    ),
                ]
            )
        return union_all(
            [
                self.released[model].only(candidate_df),
                (~self.released[model]).only(previous_df),
            ]
        )

    def mart_status(self, models: Models) -> DataFrame:
        """Return the status (published or held) and published row count for each built grid and mart."""
        entries = [
            F.struct(F.lit(mart).alias("mart"), _is_blocked(mart).alias("is_held"))
            for mart in MARTS
        ]
        decisions_df = self.grids.filter("is_built").select(
            "grid_id", F.inline(F.array(*entries))
        )
        mart_dfs = [
            models[mart].select(
                "grid_id", F.lit(mart).alias("mart"), F.lit(1).alias("row")
            )
            for mart in MARTS
        ]
        is_held = F.bool_or("is_held")
        return (
            union_all([decisions_df, *mart_dfs])
            .groupBy("grid_id", "mart")
            .agg(
                F.when(is_held, "held").otherwise("published").alias("status"),
                F.when(is_held, 0).otherwise(F.count("row")).alias("row_count"),
            )
        )


def _is_blocked(*models: str) -> Column:
    return F.arrays_overlap("failed", F.lit(get_blocking_models(*models)))
