"""Build candidate models from the raw tables: materialized and tested, but not yet published.

Each raw table is scanned once to collect dimension values, test failures and unparseable rows, and once more for each
fact it feeds. Marts are built from the materialized facts, and all later tests read the materialized data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.domain import (
    DATASETS,
    GENERATION,
    INTENSITY,
    REGIONAL,
    Dataset,
    DateRange,
)
from gridmart.functions.periods import parse_period
from gridmart.operators import dimensions, facts, marts
from gridmart.operators.conform import VIEW_NAMES, conform_all, staging_view
from gridmart.operators.data_tests import DataTest, Models, RowTest, count_failures
from gridmart.operators.frames import union_all
from gridmart.operators.readings import union_mix_rows
from gridmart.plans.holds import GENERATION_FACT, INTENSITY_FACT, PARENTS
from gridmart.session import run_concurrently
from gridmart.sources.dealing import bounded_tasks
from gridmart.sources.scratch import Scratch

FACT_BUILDERS = {
    INTENSITY_FACT: facts.intensity_fact,
    GENERATION_FACT: facts.generation_fact,
}
MART_BUILDERS = {
    "mart_daily_intensity": marts.daily_intensity,
    "mart_forecast_accuracy": marts.forecast_accuracy,
    "mart_daily_generation_mix": marts.daily_generation_mix,
}

# Raw columns used to build the dimensions.
_DIMENSION_COLUMNS = ("grid_id", "regionid", "dnoregion", "shortname", "fuel")


class CandidateBuild:
    """Builds and tests all models upstream of the facts on construction; `complete` builds the rest.

    ``suspects`` holds the raw rows that fail a test or have no parseable timestamp. ``day_sizes`` holds each fact's
    estimated row count per day. ``profiles``, if given, must be the `profile_tables` output for the same rows and tests.
    """

    def __init__(
        self,
        raw_dfs: Mapping[Dataset, DataFrame],
        tests: Sequence[DataTest],
        calendar: DateRange,
        scratch: Scratch,
        profiles: Mapping[Dataset, DataFrame] | None = None,
    ):
        self._spark = raw_dfs[INTENSITY].sparkSession
        self._calendar = calendar
        self._scratch = scratch
        self._conformed = conform_all(raw_dfs)
        self.models = {dataset.raw_table: df for dataset, df in raw_dfs.items()}
        raw_row_tests = [
            test
            for test in tests
            if isinstance(test, RowTest) and test.model in self.models
        ]
        profiles = profiles or profile_tables(raw_dfs, tests, scratch)
        self.suspects = {
            dataset: _extract_suspect_rows(profiles[dataset]).select(df.columns)
            for dataset, df in raw_dfs.items()
        }

        conformed_profiles = conform_all(
            {
                dataset: union_all([raw_dfs[dataset].limit(0), profiles[dataset]])
                for dataset in DATASETS
            }
        )
        national, generation, regional = conformed_profiles.values()
        dimension_dfs = {
            "dim_fuel": dimensions.build_fuel_dimension(generation, regional),
            "dim_region": dimensions.build_region_dimension(
                national, generation, regional
            ),
        }
        self.day_sizes = _estimate_rows_per_day(profiles)
        self._raw_rows = _row_count(profiles)
        self.models |= self._keep_all(dimension_dfs) | {
            "dim_date": dimensions.build_date_dimension(self._spark, calendar)
        }
        self.models |= {
            VIEW_NAMES[dataset]: staging_view(df, dataset)
            for dataset, df in self._conformed.items()
        }

        self._untested = [
            test for test in tests if not test.models <= self.models.keys()
        ]
        other_tests = [
            test for test in tests if test not in raw_row_tests + self._untested
        ]
        suspects_by_table = {
            dataset.raw_table: df for dataset, df in self.suspects.items()
        }
        self.failures = scratch.keep(
            count_failures(raw_row_tests, suspects_by_table).union(
                count_failures(other_tests, self.models)
            )
        )

    def complete(self, write_fact: Callable[[str, DataFrame], DataFrame]) -> None:
        """Build the facts and marts, and append their test results to ``failures``.

        Each fact is tested concurrently with building its marts. ``write_fact`` receives a fact's name and its rows
        without keys, and returns the fact as read back from storage. Deduplicating readings, computing medians and
        testing keys each buffer all rows of a task, so tasks are sized by row count.
        """
        national, generation, regional = (
            self._conformed[dataset] for dataset in (INTENSITY, GENERATION, REGIONAL)
        )
        fact_inputs = {
            INTENSITY_FACT: facts.intensity_rows(national, regional),
            GENERATION_FACT: union_mix_rows(generation, regional),
        }
        tests_by_fact = {
            fact: [
                test for test in self._untested if test.models <= {fact, *self.models}
            ]
            for fact in fact_inputs
        }

        def build_fact_and_marts(fact: str) -> tuple[Models, DataFrame]:
            fact_df = write_fact(fact, fact_inputs[fact])
            mart_dfs = {
                mart: build(fact_df, self._calendar)
                for mart, build in MART_BUILDERS.items()
                if fact in PARENTS[mart]
            }
            run_tests = partial(
                self._keep_failures, tests_by_fact[fact], self.models | {fact: fact_df}
            )
            built_marts, failures_df = run_concurrently(
                self._spark, [partial(self._keep_all, mart_dfs), run_tests]
            )
            return {fact: fact_df, **built_marts}, failures_df

        with bounded_tasks(self._spark, self._raw_rows):
            results = run_concurrently(
                self._spark,
                [partial(build_fact_and_marts, fact) for fact in fact_inputs],
            )
        for built_models, failures_df in results:
            self.models |= built_models
            self.failures = self.failures.union(failures_df)
        remaining_tests = [
            test
            for test in self._untested
            if not any(test in fact_tests for fact_tests in tests_by_fact.values())
        ]
        self.failures = self.failures.union(
            count_failures(remaining_tests, self.models)
        )

    def _keep_failures(self, tests: Sequence[DataTest], models: Models) -> DataFrame:
        return self._scratch.keep(count_failures(tests, models))

    def _keep_all(self, dfs: Mapping) -> dict:
        writes = [partial(self._scratch.keep, df) for df in dfs.values()]
        return dict(zip(dfs, run_concurrently(self._spark, writes)))


def profile_tables(
    raw_dfs: Mapping[Dataset, DataFrame], tests: Sequence[DataTest], scratch: Scratch
) -> dict[Dataset, DataFrame]:
    """Scan each raw table once and materialize, per grid and day, everything a build needs except the facts."""
    row_tests = [test for test in tests if isinstance(test, RowTest)]
    writes = [
        partial(scratch.keep, _profile_table(df, dataset, row_tests))
        for dataset, df in raw_dfs.items()
    ]
    return dict(zip(raw_dfs, run_concurrently(raw_dfs[INTENSITY].sparkSession, writes)))


def _profile_table(
    raw_df: DataFrame, dataset: Dataset, tests: Sequence[RowTest]
) -> DataFrame:
    """Count rows by day and dimension values, preserving each suspect row in full in the ``suspect`` struct."""
    failure_conditions = [
        test.offends() for test in tests if test.model == dataset.raw_table
    ]
    suspect = F.when(
        reduce(or_, failure_conditions, F.isnull("period_date")),
        F.struct(*raw_df.columns),
    ).alias("suspect")
    dated_df = raw_df.withColumn("period_date", parse_period("from_date").cast("date"))
    return dated_df.groupBy(
        *(name for name in _DIMENSION_COLUMNS if name in raw_df.columns),
        "period_date",
        suspect,
    ).count()


def _row_count(profiles: Mapping[Dataset, DataFrame]) -> int:
    return (
        union_all(profile.select("count") for profile in profiles.values())
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


def _estimate_rows_per_day(
    profiles: Mapping[Dataset, DataFrame],
) -> dict[str, DataFrame]:
    """Estimate each fact's daily row count.

    A region's intensity reading count is approximated by the row count of its most frequent fuel.
    """
    regional_counts_df = (
        profiles[REGIONAL]
        .groupBy("grid_id", "regionid", "period_date")
        .agg(F.max("count").alias("count"))
    )

    def sum_counts_by_day(*count_dfs: DataFrame) -> DataFrame:
        counts_df = union_all(
            df.select("period_date", "count") for df in count_dfs
        ).dropna()
        return counts_df.groupBy("period_date").agg(F.sum("count").alias("count"))

    return {
        INTENSITY_FACT: sum_counts_by_day(profiles[INTENSITY], regional_counts_df),
        GENERATION_FACT: sum_counts_by_day(profiles[GENERATION], profiles[REGIONAL]),
    }


def _extract_suspect_rows(profile: DataFrame) -> DataFrame:
    return profile.filter("suspect IS NOT NULL").select(
        F.inline(F.array_repeat("suspect", F.col("count").cast("int")))
    )
