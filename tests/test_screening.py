"""Tests that fact table uniqueness checks prefilter most rows and still detect every duplicate."""

from __future__ import annotations

import pytest

from gridmart.functions.keys import GENERATION_GRAIN, generation_key
from gridmart.operators import data_tests
from gridmart.operators.data_tests import WAREHOUSE_TESTS, repeated
from gridmart.plans.holds import GENERATION_FACT
from tests.support.rows import values

KEY_COLUMNS_BY_TEST_KIND = {
    "unique": ("grid_id", "generation_key"),
    "unique_combination": GENERATION_GRAIN,
}


def get_generation_fact_test(kind):
    return next(
        test
        for test in WAREHOUSE_TESTS
        if (test.model, test.kind) == (GENERATION_FACT, kind)
    )


def create_fact_df(ids_df, minutes):
    """Build fact rows for two grids and two fuel types (one null). Periods start before 1970; the first is null."""
    return ids_df.selectExpr(
        "id % 2 AS grid_id",
        "1L AS region_id",
        "if(id % 4 < 2, 'wind', NULL) AS fuel_type",
        f"TIMESTAMP_NTZ '1969-12-01 00:00:00' + nullif(id div 4, 0) * INTERVAL {minutes} MINUTE AS period_from",
    ).withColumn("generation_key", generation_key())


@pytest.mark.parametrize("kind", KEY_COLUMNS_BY_TEST_KIND)
def test_prefilter_limits_rows_passed_to_exact_duplicate_check(
    spark, monkeypatch, kind
):
    def duplicate_check_spy(df, columns):
        candidate_counts.append(df.count())
        return repeated(df, columns)

    candidate_counts = []
    monkeypatch.setattr(data_tests, "repeated", duplicate_check_spy)
    fact_df = create_fact_df(
        spark.range(20_000).union(spark.range(700, 702)), minutes=30
    )
    assert values(
        get_generation_fact_test(kind).failing({GENERATION_FACT: fact_df}),
        "grid_id",
        "n_records",
    ) == [(0, 2), (1, 2)]
    assert candidate_counts[0] < 200
