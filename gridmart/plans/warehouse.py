"""Builds the star schema from the raw tables using the write-audit-publish pattern.

Nothing is published until all data tests have run. A failed test blocks its downstream models, but only for
the affected grid; a mart is also blocked by its own test failures.

Each fact is written once, to a draft directory in the warehouse. The tests read those files, which are then moved
into place. Dimensions are swapped in the same way, so a failed write leaves the previous rows intact.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import ALL_DAYS, CALENDAR, Dataset, DateRange
from gridmart.operators.conform import (
    conform_all,
    register_staging_views,
    unreadable_rows,
)
from gridmart.operators.data_tests import (
    TEST_COLUMNS,
    WAREHOUSE_TESTS,
    DataTest,
    summarise_failures,
)
from gridmart.operators.subsets import GridSplit
from gridmart.plans.candidate import FACT_BUILDERS, CandidateBuild
from gridmart.plans.holds import (
    DIMENSIONS,
    FACTS,
    MARTS,
    ReleaseDecision,
    get_blocking_models,
)
from gridmart.session import run_concurrently
from gridmart.sources import files, schemas
from gridmart.sources.dealing import repartition_for_write
from gridmart.sources.scratch import Scratch
from gridmart.sources.table import KEYED_FILE_OPTIONS, Table

logger = logging.getLogger(__name__)

_SORT_COLUMNS = {
    "dim_date": ("full_date",),
    "dim_fuel": ("fuel_category", "fuel_type"),
    "dim_region": ("grid_id", "region_id"),
    "mart_daily_intensity": ("period_date", "region_id", "grid_id"),
    "mart_forecast_accuracy": ("period_date", "region_id", "grid_id"),
    "mart_daily_generation_mix": ("period_date", "region_id", "fuel_type", "grid_id"),
}


@dataclass(frozen=True)
class Warehouse:
    """The published tables under one root directory."""

    spark: SparkSession
    root: str

    def table(self, model: str) -> Table:
        """Return a dimension, fact or mart table. Facts and marts are partitioned by day."""
        partition_columns = () if model in DIMENSIONS else ("period_date",)
        path = f"{self.root}/{model}"
        sort_columns = _SORT_COLUMNS.get(model, ())
        return Table(
            self.spark,
            path,
            schemas.MODELS[model],
            partition_columns,
            sort_columns,
            write_options=KEYED_FILE_OPTIONS,
        )

    @property
    def test_report(self) -> Table:
        """The result of every test in the last build, aggregated across grids."""
        schema = "model string, test string, column_name string, failures bigint, passed boolean"
        return Table(self.spark, f"{self.root}/audit/test_report", schema)

    @property
    def test_failures(self) -> Table:
        """The failed tests of the last build, by grid."""
        return Table(
            self.spark, f"{self.root}/audit/test_failures", schemas.TEST_FAILURES
        )

    @property
    def mart_status(self) -> Table:
        """The last build's status (published or held) and published row count per grid and mart."""
        schema = "grid_id bigint, mart string, status string, row_count bigint"
        return Table(self.spark, f"{self.root}/audit/mart_status", schema)

    @property
    def unreadable_rows(self) -> Table:
        """The malformed raw rows that the last build excluded from the fact tables."""
        schema = "raw_table string, id bigint, grid_id bigint, from_date string, payload string"
        return Table(self.spark, f"{self.root}/audit/unreadable_rows", schema)

    def hold_reasons(self) -> DataFrame:
        """Return one row per grid, blocked mart and failed test from the last build or audit."""
        blocked_marts = F.array_compact(
            F.array(
                *(
                    F.when(F.col("model").isin(get_blocking_models(mart)), mart)
                    for mart in MARTS
                )
            )
        )
        return self.test_failures.read().select(
            "grid_id", F.explode(blocked_marts).alias("mart"), *TEST_COLUMNS, "failures"
        )

    def publish(
        self, model: str, df: DataFrame, calendar: DateRange = CALENDAR
    ) -> None:
        """Overwrite a model's table. Fact keys are added after the shuffle and sort because they dominate row size."""
        table = self.table(model)
        if model in FACTS:
            sorted_df = repartition_for_write(
                df, table.partition_by
            ).sortWithinPartitions(*table.partition_by)
            table.overwrite(FACT_BUILDERS[model](sorted_df, calendar), clustered=True)
        elif model in MARTS:
            table.overwrite(df)
        else:
            with Scratch(self.spark, within=self.root) as draft_dir:
                draft = replace(table, path=draft_dir.new_path())
                draft.overwrite(df)
                self.switch(model, draft.path)

    def switch(self, model: str, draft_path: str) -> None:
        """Swap in a fully written directory as the model's table and retire the previous version."""
        self.table(model).switch_to(
            draft_path, f"{self.root}/retired/{model}-{uuid4().hex[:12]}"
        )

    def unused_folders(self) -> list[str]:
        """List retired tables and drafts orphaned by killed builds. They are safe to delete when no job is running."""
        return files.find(self.spark, self.root, "{retired/*,draft-*}")

    def expose(self) -> None:
        """Register each published model as a temporary view of the same name."""
        for model in schemas.MODELS:
            self.table(model).read().createOrReplaceTempView(model)


def audit(
    warehouse: Warehouse,
    raw: Mapping[Dataset, DataFrame],
    *,
    calendar: DateRange = CALENDAR,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS,
) -> DataFrame:
    """Build and test the models from the raw tables without publishing them; write and return the test report."""
    with Scratch(warehouse.spark) as scratch:
        candidate = CandidateBuild(raw, tests, calendar, scratch)

        def write_draft(fact: str, df: DataFrame) -> DataFrame:
            draft = replace(
                warehouse.table(fact), path=scratch.new_path(), partition_by=()
            )
            draft.overwrite(FACT_BUILDERS[fact](df, calendar), clustered=True)
            return draft.read()

        candidate.complete(write_draft)
        warehouse.test_failures.overwrite(candidate.failures, clustered=True)
    warehouse.test_report.overwrite(
        summarise_failures(tests, warehouse.test_failures.read()), clustered=True
    )
    return warehouse.test_report.read()


def build(
    warehouse: Warehouse,
    raw: Mapping[Dataset, DataFrame],
    *,
    grids: GridSplit | None = None,
    keep_previous: bool = False,
    calendar: DateRange = CALENDAR,
    tests: Sequence[DataTest] = WAREHOUSE_TESTS,
    profiles: Mapping[Dataset, DataFrame] | None = None,
) -> int:
    """Build, test and publish the warehouse for ``grids`` (default: all); return the number with a blocked mart.

    A build overwrites the tables. With ``keep_previous``, blocked or unselected grids retain their previously
    published rows. The staging views always expose all of ``raw``. If `profile_tables` has already been computed
    for ``raw`` and ``tests``, pass the result as ``profiles`` to save a scan of each table.
    """
    spark = warehouse.spark
    register_staging_views(conform_all(raw))
    previous = {
        model: warehouse.table(model).read(ALL_DAYS if keep_previous else ())
        for model in schemas.MODELS
    }
    with Scratch(spark) as scratch, Scratch(spark, within=warehouse.root) as draft_dir:
        if grids:
            raw = {dataset: grids.only(df) for dataset, df in raw.items()}
            if grids.needs_shuffle:
                raw = {dataset: scratch.keep(df) for dataset, df in raw.items()}
            if profiles and grids.n_others:
                profiles = {
                    dataset: scratch.keep(grids.only(df))
                    for dataset, df in profiles.items()
                }
        candidate = CandidateBuild(raw, tests, calendar, scratch, profiles)
        models = candidate.models
        draft_paths = {fact: draft_dir.new_path() for fact in FACTS}

        # Only upstream tests can block a fact, so its draft can already be partitioned by release status.
        upstream_decision = ReleaseDecision.of(
            candidate.failures, models["dim_region"], previous["dim_region"], scratch
        )

        def write_draft(fact: str, df: DataFrame) -> DataFrame:
            schema = f"{schemas.MODELS[fact]}, released boolean"
            partition_columns = ("released", "period_date")
            draft = replace(
                warehouse.table(fact),
                path=draft_paths[fact],
                schema=schema,
                partition_by=partition_columns,
            )
            flagged_df = upstream_decision.released[fact].mark(df, "released")
            sorted_df = repartition_for_write(
                flagged_df, ["period_date"], candidate.day_sizes[fact]
            ).sortWithinPartitions(*partition_columns)
            draft.overwrite(
                FACT_BUILDERS[fact](sorted_df, calendar, "released"), clustered=True
            )
            return draft.read().drop("released")

        write_quarantine = partial(
            warehouse.unreadable_rows.overwrite, unreadable_rows(candidate.suspects)
        )
        run_concurrently(
            spark, [partial(candidate.complete, write_draft), write_quarantine]
        )
        warehouse.test_failures.overwrite(candidate.failures, clustered=True)
        failures = warehouse.test_failures.read()
        decision = ReleaseDecision.of(
            failures, models["dim_region"], previous["dim_region"], scratch
        )

        def publish(model: str) -> None:
            if model in FACTS:
                released_table = replace(
                    warehouse.table(model), path=f"{draft_paths[model]}/released=true"
                )
                unreleased_grids = ~upstream_decision.released[model]
                released_table.append(
                    unreleased_grids.only(previous[model]),
                    clustered=not unreleased_grids.needs_shuffle,
                )
                warehouse.switch(model, released_table.path)
            else:
                warehouse.publish(
                    model, decision.release(model, models[model], previous[model])
                )

        write_report = partial(
            warehouse.test_report.overwrite,
            summarise_failures(tests, failures),
            clustered=True,
        )
        run_concurrently(
            spark, [write_report, *(partial(publish, model) for model in DIMENSIONS)]
        )
        for layer in (FACTS, MARTS):
            run_concurrently(spark, [partial(publish, model) for model in layer])
        warehouse.mart_status.overwrite(decision.mart_status(models), clustered=True)

    if decision.held_grids:
        logger.error(
            "Marts are held for %d grid(s); see %s",
            decision.held_grids,
            warehouse.test_failures.path,
        )
    return decision.held_grids
