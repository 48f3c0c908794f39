"""Declarative data tests, the warehouse test suite, and a runner that shares scans between tests.

A test targets a model and returns its failing rows or values; it passes if there are none. Nulls fail
only `NotNull`. In a model that has a ``grid_id``, every failure is attributed to its grid.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.domain import FUEL_CATEGORIES, MAX_INTENSITY, MIN_INTENSITY
from gridmart.functions.keys import GENERATION_GRAIN, INTENSITY_GRAIN
from gridmart.operators.frames import union_all
from gridmart.operators.screening import sharing_a_hash, sharing_a_period
from gridmart.sources.schemas import TEST_FAILURES
from gridmart.sources.table import create_empty_df

Models = Mapping[str, DataFrame]
TEST_COLUMNS = ("model", "test", "column_name")


@dataclass(frozen=True)
class DataTest(ABC):
    """Base class for a data quality test on one model."""

    model: str
    kind: ClassVar[str]

    @property
    def label(self) -> dict[str, str]:
        """The fields that identify the test in reports. The column name is empty for a multi-column test."""
        return dict(
            zip(TEST_COLUMNS, (self.model, self.kind, getattr(self, "column", "")))
        )

    @property
    def models(self) -> set[str]:
        """The models that the test reads."""
        return {self.model}

    @abstractmethod
    def failing(self, models: Models) -> DataFrame:
        """Return one row per failure, for debugging."""

    def tally(self, models: Models) -> DataFrame:
        """Return ``grid_id, failures`` rows that sum to the total failure count."""
        failures_df = self.failing(models)
        return failures_df.select(
            _grid_id_column(failures_df), F.lit(1).alias("failures")
        )


class RowTest(DataTest):
    """Base class for tests that evaluate each row independently."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failing(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.offends())


@dataclass(frozen=True)
class NotNull(RowTest):
    """Checks that the column contains no nulls."""

    column: str
    kind = "not_null"

    def offends(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class InRange(RowTest):
    """Checks that all of the columns are between ``low`` and ``high``, inclusive."""

    columns: tuple[str, ...]
    low: float
    high: float
    kind = "in_range"

    def offends(self) -> Column:
        return reduce(
            or_, (~F.col(name).between(self.low, self.high) for name in self.columns)
        )


@dataclass(frozen=True)
class ValueTest(DataTest):
    """Base class for tests on a column's distinct values and their counts."""

    column: str

    def concerns(self) -> Column:
        """Return a predicate that selects the rows whose values are counted."""
        return F.col(self.column).isNotNull()


@dataclass(frozen=True)
class AcceptedValues(ValueTest):
    """Checks that the column contains only the listed values. Each distinct unlisted value is one failure."""

    values: tuple[str, ...]
    kind = "accepted_values"

    def concerns(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failing(self, models: Models) -> DataFrame:
        return _count_values(models[self.model].filter(self.concerns()), [self.column])


@dataclass(frozen=True)
class Unique(ValueTest):
    """Checks that the column is unique within each grid. Each duplicated value is one failure."""

    kind = "unique"

    def failing(self, models: Models) -> DataFrame:
        return repeated(models[self.model].filter(self.concerns()), [self.column])


@dataclass(frozen=True)
class UniqueKey(Unique):
    """`Unique` for the long keys of a large model. Only keys whose hashes collide are shuffled and compared."""

    def failing(self, models: Models) -> DataFrame:
        df = models[self.model].filter(self.concerns())
        return repeated(
            sharing_a_hash(df, _grouping_columns(df, [self.column])), [self.column]
        )


@dataclass(frozen=True)
class Relationship(ValueTest):
    """Checks referential integrity against the parent's column of the same name. Each orphan row is one failure."""

    parent: str
    kind = "relationships"

    def failing(self, models: Models) -> DataFrame:
        return (
            models[self.model]
            .filter(self.concerns())
            .join(models[self.parent], self.column, "left_anti")
        )

    @property
    def models(self) -> set[str]:
        return {self.model, self.parent}

    def tally(
        self,
        models: Models,
        batched_tests: Mapping[int, RowTest | Relationship] | None = None,
    ) -> DataFrame:
        """Count orphans, aggregating by foreign key before the anti join because many fact rows share a key.

        ``batched_tests`` maps test numbers to this test and others on its model. They share one scan, and ``test_no``
        identifies their rows. Row test failures are counted like orphans, since no parent row has their test number.
        """
        tests = batched_tests or {0: self}
        test_no_exprs, join_keys, parent_dfs = [], {}, []
        for test_no, test in tests.items():
            if isinstance(test, RowTest):
                test_no_exprs.append(F.when(test.offends(), test_no))
            else:
                key = F.col(test.column)
                key_alias = f"key_{test_no}"
                test_no_exprs.append(F.when(test.concerns(), test_no))
                join_keys[key_alias] = F.when(F.col("test_no") == test_no, key)
                parent_dfs.append(
                    models[test.parent].select(
                        F.lit(test_no).alias("test_no"), key.alias(key_alias)
                    )
                )

        exploded_df = (
            models[self.model]
            .withColumn("test_no", F.explode(F.array(*test_no_exprs)))
            .filter("test_no IS NOT NULL")
        )
        key_counts_df = _count_values(
            exploded_df.withColumns(join_keys), ["test_no", *join_keys]
        )
        parent_keys_df = union_all(parent_dfs)
        orphans_df = key_counts_df.join(
            parent_keys_df,
            [
                key_counts_df[name].eqNullSafe(parent_keys_df[name])
                for name in parent_keys_df.columns
            ],
            "left_anti",
        )
        return orphans_df.select(
            _grid_id_column(orphans_df), "test_no", F.col("n_records").alias("failures")
        )


@dataclass(frozen=True)
class UniqueCombination(DataTest):
    """Checks that the combination of columns is unique. Each duplicated combination is one failure."""

    columns: tuple[str, ...]
    kind = "unique_combination"

    def failing(self, models: Models) -> DataFrame:
        return repeated(models[self.model], self.columns)


@dataclass(frozen=True)
class UniqueGrain(UniqueCombination):
    """`UniqueCombination` for half-hourly rows, where ``period_from`` is one of the columns."""

    def failing(self, models: Models) -> DataFrame:
        series_key = [name for name in self.columns if name != "period_from"]
        return repeated(
            sharing_a_period(models[self.model], series_key, "period_from"),
            self.columns,
        )


def repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``columns``, with their row count as ``n_records``."""
    return _count_values(df, columns).filter(F.col("n_records") > 1)


def count_failures(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Count the ``failures`` per failed test and grid, in a single Spark plan.

    A model's row tests and relationship tests share one scan. Any other test reads only its own columns.
    ``grid_id`` is null for a model without one.
    """
    if not tests:
        return create_empty_df(
            next(iter(models.values())).sparkSession, StructType.fromDDL(TEST_FAILURES)
        )
    batches_by_model: dict[str, dict[int, RowTest | Relationship]] = defaultdict(dict)
    failure_dfs = []
    for test_no, test in enumerate(tests):
        if isinstance(test, RowTest | Relationship):
            batches_by_model[test.model][test_no] = test
        else:
            failure_dfs.append(test.tally(models).withColumn("test_no", F.lit(test_no)))
    for model, batched_tests in batches_by_model.items():
        relationship = next(
            (test for test in batched_tests.values() if isinstance(test, Relationship)),
            None,
        )
        failure_dfs.append(
            relationship.tally(models, batched_tests)
            if relationship
            else _find_failing_rows(models[model], batched_tests)
        )
    return (
        union_all(failure_dfs)
        .groupBy("test_no", "grid_id")
        .agg(F.sum("failures").alias("failures"))
        .select(
            *(_test_label_column(tests, name).alias(name) for name in TEST_COLUMNS),
            "grid_id",
            "failures",
        )
    )


def summarise_failures(tests: Sequence[DataTest], failures_df: DataFrame) -> DataFrame:
    """Return one row per test, including passing tests, with its total failures across all grids."""
    tests_df = failures_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([test.label for test in tests])
    )
    total_failures = F.coalesce(F.sum("failures"), F.lit(0))
    grouped_by_test = union_all([tests_df, failures_df]).groupBy(*TEST_COLUMNS)
    return grouped_by_test.agg(
        total_failures.alias("failures"), (total_failures == 0).alias("passed")
    )


def _find_failing_rows(df: DataFrame, tests: Mapping[int, RowTest]) -> DataFrame:
    """Return one failure per row and failed test. Predicate pushdown lets the scan skip row groups without failures."""
    failure_conditions = {test_no: test.offends() for test_no, test in tests.items()}
    failed_tests = F.array_compact(
        F.array(
            *(
                F.when(condition, test_no)
                for test_no, condition in failure_conditions.items()
            )
        )
    )
    failing_df = df.filter(reduce(or_, failure_conditions.values()))
    return failing_df.select(
        _grid_id_column(df),
        F.explode(failed_tests).alias("test_no"),
        F.lit(1).alias("failures"),
    )


def _test_label_column(tests: Sequence[DataTest], field: str) -> Column:
    return F.lit([test.label[field] for test in tests])[F.col("test_no")]


def _grid_id_column(df: DataFrame) -> Column:
    return (
        F.col("grid_id")
        if "grid_id" in df.columns
        else F.lit(None).cast("bigint").alias("grid_id")
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*_grouping_columns(df, columns)).agg(
        F.count("*").alias("n_records")
    )


def _grouping_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(["grid_id", *columns] if "grid_id" in df.columns else columns)
    )


def _not_null_tests(model: str, *columns: str) -> list[DataTest]:
    return [NotNull(model, column) for column in columns]


def _primary_key_tests(model: str, *columns: str) -> list[DataTest]:
    return [
        *(Unique(model, column) for column in columns),
        *_not_null_tests(model, *columns),
    ]


def _foreign_key_tests(model: str, **parents: str) -> list[DataTest]:
    return [
        *(Relationship(model, key, parent) for key, parent in parents.items()),
        *_not_null_tests(model, *parents),
    ]


INTENSITY_IN_RANGE = InRange(
    "stg_national_intensity",
    ("forecast_intensity", "actual_intensity"),
    MIN_INTENSITY,
    MAX_INTENSITY,
)

WAREHOUSE_TESTS: tuple[DataTest, ...] = (
    *_not_null_tests("raw_national_intensity", "from_date", "to_date"),
    *_not_null_tests("raw_generation", "from_date", "to_date", "fuel"),
    *_not_null_tests("raw_regional", "from_date", "to_date", "regionid", "fuel"),
    INTENSITY_IN_RANGE,
    *_primary_key_tests("dim_date", "date_key", "full_date"),
    *_primary_key_tests("dim_fuel", "fuel_key", "fuel_type"),
    AcceptedValues("dim_fuel", "fuel_category", FUEL_CATEGORIES),
    *_primary_key_tests("dim_region", "region_key", "region_id"),
    UniqueKey("fct_half_hourly_intensity", "intensity_key"),
    *_foreign_key_tests(
        "fct_half_hourly_intensity", date_key="dim_date", region_key="dim_region"
    ),
    *_not_null_tests(
        "fct_half_hourly_intensity", "intensity_key", "period_from", "region_id"
    ),
    UniqueGrain("fct_half_hourly_intensity", INTENSITY_GRAIN),
    UniqueKey("fct_half_hourly_generation", "generation_key"),
    *_foreign_key_tests(
        "fct_half_hourly_generation",
        date_key="dim_date",
        region_key="dim_region",
        fuel_key="dim_fuel",
    ),
    *_not_null_tests(
        "fct_half_hourly_generation", "generation_key", "period_from", "fuel_type"
    ),
    UniqueGrain("fct_half_hourly_generation", GENERATION_GRAIN),
    *_primary_key_tests("mart_daily_intensity", "daily_intensity_key"),
    *_not_null_tests("mart_daily_intensity", "period_date", "region_id"),
    *_primary_key_tests("mart_daily_generation_mix", "daily_generation_key"),
    *_not_null_tests("mart_daily_generation_mix", "period_date", "fuel_type"),
    *_primary_key_tests("mart_forecast_accuracy", "forecast_accuracy_key"),
    *_not_null_tests("mart_forecast_accuracy", "period_date"),
)
