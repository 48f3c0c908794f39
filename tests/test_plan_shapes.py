"""Tests for physical plan properties that determine whether a query scales to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from gridmart.operators import frames
from gridmart.queries.catalog import all_queries
from gridmart.queries.definitions import get_definition
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import slot_timestamp, landed_file_row, staged, values
from tests.support.session import get_shared_tables_path

# Queries whose work is fully captured by the plan of the returned DataFrame.
REPORT_QUERY_NAMES = sorted(
    name
    for name, query in all_queries().items()
    if re.search(r"\.(analytics|quality)\.", query.__module__)
    and name not in ("data_test_report", "mart_hold_reasons")
)


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(as_if_large, capsys):
    def explain(query):
        (
            all_queries()[query](as_if_large, get_shared_tables_path("sf0.001"))
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_avoid_cross_joins_broadcasts_and_unaggregated_single_partition_shuffles(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_raw_rows_are_aggregated_before_shuffle(plan_of, name):
    for plan_above_scan in plan_of(name).split("FileScan")[:-1]:
        _, exchange, pre_shuffle_plan = plan_above_scan.rpartition("Exchange")
        assert not exchange or "Aggregate" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("check_intensity_range", "LessThan(forecast,0)"),
        ("check_relationships", "EqualTo(regionid,0)"),
        ("forecast_error_bands", "IsNotNull(actual)"),
        ("flatten_generation_mix", "EqualTo(dataset,national_generation_mix)"),
        ("learn_index_labels", "GreaterThanOrEqual(from_date,2026-03-29)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in "".join(re.findall("PushedFilters.*", plan_of(name)))


def test_scan_prunes_unused_columns(plan_of):
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan_of("daily_region_ranking")))
    assert schemas == {
        "struct<id:bigint,grid_id:bigint,from_date:string,regionid:bigint,forecast:int,fuel:string>"
    }


def test_json_body_is_parsed_once(plan_of):
    assert plan_of("flatten_regional_mix").count("parseJson") == 1


@pytest.fixture
def no_lookup_is_small(monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_salts_only_hot_keys_and_preserves_filter_pushdown(
    spark, scratch, plan_of, no_lookup_is_small, how
):
    skewed_df = scratch.keep(
        spark.range(300).withColumn("grid_id", F.least(F.col("id") % 30, F.lit(3)))
    )
    lookup_df = spark.range(1, 5).toDF("grid_id")
    assert frames._compute_hot_key_salts(skewed_df, ["grid_id"]).collect() == [(3, 3)]
    salted_df = frames.join_lookup(skewed_df, lookup_df, ["grid_id"], how)
    assert values(salted_df, *salted_df.columns) == values(
        skewed_df.join(lookup_df, "grid_id", how), "grid_id", "id"
    )
    assert re.search(
        r"SortMergeJoin(?s:.*)PushedFilters: .*GreaterThan\(id,7\)",
        plan_of(salted_df.filter("id > 7")),
    )
    unsalted_df = frames.join_lookup(
        skewed_df.filter("id < 9"), lookup_df, ["grid_id"], how
    )
    assert not re.search("Broadcast|Generate", plan_of(unsalted_df))


@pytest.mark.parametrize("name", ["load_staged_days"])
def test_jobs_match_reference_sql_without_broadcast_lookups(
    spark, odd_dir, no_lookup_is_small, name
):
    assert_same_rows(
        all_queries()[name](spark, odd_dir), run_sql(get_definition(name), odd_dir)
    )
