"""Tests that the approximate reports match the exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.domain import INTENSITY
from gridmart.operators.conform import conform_all
from gridmart.operators.monitoring import profile_distinct_counts
from gridmart.queries.analytics.mixes import approx_mix_quantiles
from gridmart.queries.definitions import get_definition
from gridmart.queries.quality.monitoring import approx_raw_profile
from tests.support.compare import run_sql
from tests.support.rows import slot_timestamp, national, raw_tables, values
from tests.support.session import get_shared_tables_path


@pytest.fixture(params=["shared", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_shared_tables_path("sf0.1")


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    quantiles_df = approx_mix_quantiles(spark, data_dir)
    estimates = values(quantiles_df, *quantiles_df.columns)
    groups = run_sql(get_definition("shares_by_fuel"), data_dir).to_pylist()
    for (*key, count, p05, p50, p95), exact in zip(estimates, groups, strict=True):
        shares = np.array(exact["shares"])
        assert (*key, count) == (exact["grid_id"], exact["fuel_type"], len(shares))
        assert shares.min() <= p05 <= p50 <= p95 <= shares.max()
        for rank, estimate in ((0.05, p05), (0.5, p50), (0.95, p95)):
            assert (shares < estimate).mean() <= rank + 0.01 and (
                shares <= estimate
            ).mean() >= rank - 0.01


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    profile_df = approx_raw_profile(spark, data_dir)
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(get_definition("exact_raw_profile"), data_dir).to_pylist()
    )
    for estimate, exact in zip(
        values(profile_df, *profile_df.columns), exact_rows, strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_duplicate_rows_do_not_change_distinct_count_estimates(spark):
    raw = raw_tables([national(slot_timestamp(0))])
    unique_df = raw[INTENSITY].withColumn(
        "grid_id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    estimates = [
        values(
            profile_distinct_counts(conform_all(raw | {INTENSITY: df})),
            "series_estimate",
            "readings_estimate",
        )
        for df in (unique_df, unique_df.union(unique_df).repartition(5))
    ]
    assert estimates[0] == estimates[1]
