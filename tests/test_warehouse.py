"""Tests for warehouse builds: which models a failed data test blocks and how rebuilds affect existing tables."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmart.domain import REGIONAL
from gridmart.operators.conform import VIEW_NAMES, conform_all
from gridmart.operators.facts import generation_fact
from gridmart.operators.monitoring import StaleDataError, require_fresh
from gridmart.plans import candidate, catalog
from gridmart.plans.holds import GENERATION_FACT
from gridmart.plans.warehouse import Warehouse, build
from gridmart.queries.definitions import get_definition
from gridmart.sources.inputs import raw_locations
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    slot_timestamp,
    list_data_files,
    generation,
    national,
    raw_tables,
    regional,
    staged,
    create_staged_tables,
    values,
)

CLEAN, OUT_OF_RANGE, REPEATED_FUEL, RENAMED_REGION = GRIDS = (4, 3, 2, 1)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    row_builders = (national, generation, regional)
    national_rows, generation_rows, regional_rows = (
        [build_row(slot_timestamp(0), grid_id=grid_id) for grid_id in GRIDS]
        for build_row in row_builders
    )
    national_rows += [
        national("n/a", grid_id=CLEAN),
        national(slot_timestamp(1), 1001, grid_id=OUT_OF_RANGE),
    ]
    generation_rows += [
        generation(slot_timestamp(0), " Wind", grid_id=REPEATED_FUEL),
        generation(slot_timestamp(0), "coal", grid_id=CLEAN),
    ]
    regional_rows += [
        regional(slot_timestamp(1), "peat", shortname="Downs", grid_id=RENAMED_REGION)
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert (
        build(warehouse, raw_tables(national_rows, generation_rows, regional_rows)) == 3
    )
    return warehouse


@pytest.mark.parametrize(
    "model, grids",
    [
        ("dim_region", GRIDS),
        ("fct_half_hourly_intensity", (CLEAN, REPEATED_FUEL)),
        ("fct_half_hourly_generation", (CLEAN, OUT_OF_RANGE, REPEATED_FUEL)),
        ("mart_daily_intensity", (CLEAN, REPEATED_FUEL)),
        ("mart_forecast_accuracy", (CLEAN, REPEATED_FUEL)),
        ("mart_daily_generation_mix", (CLEAN, OUT_OF_RANGE)),
    ],
)
def test_failed_data_test_blocks_only_downstream_models_for_affected_grid(
    built, model, grids
):
    assert set(values(built.table(model).read(), "grid_id")) == set(grids)


def test_build_writes_data_quality_reports(built):
    assert built.test_report.read().count() == 54
    assert set(values(built.test_failures.read(), "grid_id", "model")) == {
        (OUT_OF_RANGE, "stg_national_intensity"),
        (REPEATED_FUEL, "fct_half_hourly_generation"),
        (RENAMED_REGION, "dim_region"),
    }
    assert values(built.unreadable_rows.read(), "grid_id", "from_date") == [
        (CLEAN, "n/a")
    ]


def test_fact_table_joins_to_dimensions_in_sql(spark, built):
    built.expose()
    joined_df = spark.sql(
        """
        SELECT day_name, region_shortname, fuel_category FROM fct_half_hourly_generation AS fact
        JOIN dim_date USING (date_key) JOIN dim_region USING (region_key) JOIN dim_fuel USING (fuel_key)
        WHERE fact.grid_id = :grid
        """,
        {"grid": CLEAN},
    )
    assert values(joined_df, *joined_df.columns) == [
        ("Monday   ", "Hills", "renewable"),
        ("Monday   ", "National Grid", "fossil"),
        ("Monday   ", "National Grid", "renewable"),
    ]
    assert "fuel_type" in spark.table("stg_regional").columns


def test_date_dimension_matches_reference_sql(built, odd_dir):
    assert_same_rows(
        built.table("dim_date").read(), run_sql(get_definition("dim_date"), odd_dir)
    )


@pytest.mark.parametrize(
    "model",
    ["dim_fuel", "dim_region", "mart_daily_intensity", "mart_daily_generation_mix"],
)
def test_dimensions_and_marts_are_written_in_sort_order(built, model):
    table = built.table(model)
    sort_columns = [
        column for column in table.order_by if column not in table.partition_by
    ]
    arrow_tables = (
        pq.ParquetFile(path).read(sort_columns)
        for path in sorted(list_data_files(table.path))
    )
    sort_keys = [
        [row[column] for column in sort_columns]
        for arrow_table in arrow_tables
        for row in arrow_table.to_pylist()
    ]
    assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_failed_dimension_write_preserves_existing_rows(built):
    table = built.table("dim_region")
    rows_before = table.read().collect()
    with pytest.raises(PySparkException):
        built.publish(
            "dim_region",
            table.read().withColumn("dno_region", F.raise_error(F.col("region_key"))),
        )
    assert table.read().collect() == rows_before and built.unused_folders() == []


def test_build_validates_stored_keys_and_scans_regional_table_three_times(
    spark, store, monkeypatch
):
    def build_fact_with_duplicate_keys(*args):
        return generation_fact(*args).withColumn(
            "generation_key", F.lit("corrupted for the test")
        )

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    monkeypatch.setitem(
        candidate.FACT_BUILDERS, GENERATION_FACT, build_fact_with_duplicate_keys
    )
    raw_dfs = raw_tables(
        [], [], [regional(slot_timestamp(0)), regional(slot_timestamp(1))]
    )
    scan_count = spark.sparkContext.accumulator(0)
    raw_dfs[REGIONAL] = (
        raw_dfs[REGIONAL].coalesce(1).mapInArrow(count_scans, raw_dfs[REGIONAL].schema)
    )
    assert build(store.warehouse, raw_dfs) == 1
    assert values(store.warehouse.test_failures.read(), "test", "column_name") == [
        ("unique", "generation_key")
    ]
    assert scan_count.value == 3


def test_registered_views_match_reference_sql(spark, built, odd_dir):
    catalog.register(built, raw_locations(odd_dir), "odd_views")
    for view in VIEW_NAMES.values():
        assert not spark.catalog.getTable(f"odd_views.{view}").isTemporary
        assert_same_rows(
            spark.newSession().table(f"odd_views.{view}"),
            run_sql(get_definition(view), odd_dir),
        )


def test_registered_tables_and_views_reflect_latest_build(spark, store):
    for days in ([DAY], [DAY, NEXT_DAY]):
        store.raw_tables.load(
            create_staged_tables([staged(slot_timestamp(0, days[-1]), days[-1])])
        )
        build(store.warehouse, store.raw_tables.read())
        catalog.register(store.warehouse, store.raw_tables.locations(), "rebuilt")
        for model in (
            "stg_national_intensity",
            "fct_half_hourly_intensity",
            "mart_daily_intensity",
        ):
            assert values(spark.table(f"rebuilt.{model}"), "period_date") == days
    assert (
        spark.table("rebuilt.stg_regional").isEmpty()
        and len(store.warehouse.unused_folders()) == 5
    )


def test_freshness_check_raises_when_grid_has_no_national_rows_for_day(spark):
    readings = [national(slot_timestamp(48)), national(slot_timestamp(47), grid_id=2)]
    conformed_dfs = conform_all(
        raw_tables(readings, [generation(slot_timestamp(48), grid_id=3)])
    )
    require_fresh(conformed_dfs, NEXT_DAY, grid_id=1)
    require_fresh(conformed_dfs, DAY, grid_id=1)
    for grid_id in (2, 3, 99, None):
        with pytest.raises(StaleDataError):
            require_fresh(conformed_dfs, NEXT_DAY, grid_id)
