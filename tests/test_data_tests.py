"""Tests for each data test type and for the runner that counts failures in a single query plan."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from gridmart.operators.data_tests import (
    WAREHOUSE_TESTS,
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    count_failures,
    summarise_failures,
)
from tests.support.rows import values

# Expected failure counts for each data test, keyed by grid ID.
EXPECTED_FAILURES = {
    NotNull("child", "fuel"): {2: 2},
    NotNull("child", "grid_id"): {},
    InRange("child", ("share", "grid_id"), 0, 100): {1: 1, 2: 1},
    AcceptedValues("child", "fuel", ("wind",)): {1: 1},
    Unique("child", "fuel"): {1: 1},
    Unique("parent", "fuel"): {None: 1},
    UniqueCombination("child", ("fuel", "share")): {1: 1},
    Relationship("child", "fuel", "parent"): {1: 3},
}


@pytest.fixture
def models(spark):
    child_data = {
        "grid_id": [1, 1, 1, 1, 2, 2, 2],
        "fuel": ["peat", "peat", "peat", "wind", "wind", None, None],
        "share": [0, 0, 100, 101, None, -1, 5],
    }
    parent_data = {"fuel": ["wind", "wind", None]}
    return {
        "child": spark.createDataFrame(pa.table(child_data)),
        "parent": spark.createDataFrame(pa.table(parent_data)),
    }


def test_failures_are_counted_per_test_and_grid(models):
    failures_df = count_failures(list(EXPECTED_FAILURES), models)
    assert values(
        failures_df, "model", "test", "column_name", "grid_id", "failures"
    ) == sorted(
        (*test.label.values(), grid_id, count)
        for test, by_grid in EXPECTED_FAILURES.items()
        for grid_id, count in by_grid.items()
    )
    report_df = summarise_failures(list(EXPECTED_FAILURES), failures_df)
    assert values(
        report_df, "model", "test", "column_name", "failures", "passed"
    ) == sorted(
        (*test.label.values(), sum(by_grid.values()), not by_grid)
        for test, by_grid in EXPECTED_FAILURES.items()
    )


@pytest.mark.parametrize(
    "test", EXPECTED_FAILURES, ids=lambda test: "-".join(test.label.values())
)
def test_failing_rows_match_failure_count(models, test):
    assert test.failing(models).count() == sum(EXPECTED_FAILURES[test].values())


def test_relationship_and_row_level_tests_share_one_scan(models, scratch, capsys):
    input_models = models | {
        "child": scratch.keep(models["child"]),
        "shares": models["child"].select("share"),
    }
    relationships = [
        Relationship("child", "fuel", "parent"),
        Relationship("child", "share", "shares"),
    ]
    count_failures([NotNull("child", "fuel"), *relationships], input_models).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("copies", [0, 2])
def test_shared_scan_counts_match_individual_tests(spark, copies):
    rows = [
        (1, "a", "b", 1),
        (1, "b", "a", 0),
        (2, "", "", 7),
        (2, None, None, None),
        (None, "c", None, 1),
    ]
    child_table = pa.table(
        dict(zip(("grid_id", "first", "second", "number"), zip(*rows)))
    )
    tables = {
        "child": pa.concat_tables([child_table.slice(0, 0), *[child_table] * copies]),
        "firsts": pa.table({"first": ["a", "a", None, "z"]}),
        "seconds": pa.table({"second": ["b", ""]}),
        "numbers": pa.table({"number": pa.array([], pa.int32())}),
    }
    models = {name: spark.createDataFrame(table) for name, table in tables.items()}
    tests = [
        Relationship("child", column, f"{column}s")
        for column in ("first", "second", "number")
    ]
    tests += [NotNull("child", "second"), InRange("child", ("number",), 1, 5)]
    tests += [Relationship("firsts", "first", "child"), NotNull("firsts", "first")]

    violations = [
        (test, row.asDict()) for test in tests for row in test.failing(models).collect()
    ]
    expected_counts = Counter(
        (*test.label.values(), row.get("grid_id")) for test, row in violations
    )
    assert {
        row[:-1]: row.failures for row in count_failures(tests, models).collect()
    } == expected_counts
    assert expected_counts.total() == (26 if copies else 4)


def test_warehouse_suite_has_expected_test_counts():
    assert len({tuple(test.label.values()) for test in WAREHOUSE_TESTS}) == 54
    assert Counter(test.kind for test in WAREHOUSE_TESTS) == dict(
        not_null=34,
        unique=11,
        relationships=5,
        unique_combination=2,
        accepted_values=1,
        in_range=1,
    )
