"""Tests that surrogate keys, which dominate fact table size, are added after sorting and always compressed."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from gridmart.operators.facts import generation_fact
from gridmart.plans import candidate
from gridmart.plans.holds import GENERATION_FACT
from gridmart.plans.warehouse import audit, build
from gridmart.queries.quality.checks import mart_hold_reasons
from gridmart.queries.warehouse.models import fct_half_hourly_generation
from tests.support.rows import (
    slot_timestamp,
    generation,
    national,
    raw_tables,
    values,
    write_tables,
)

GENERATION_MIX_ROWS = [
    generation(slot_timestamp(slot), f"fuel {i}")
    for slot in range(48)
    for i in range(40)
]


def bytes_per_key(fact_df):
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in fact_df.inputFiles()
    ]
    chunks = [
        footer.row_group(i).column(0)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert {chunk.path_in_schema for chunk in chunks} == {"generation_key"}
    return sum(chunk.total_compressed_size for chunk in chunks) / sum(
        chunk.num_values for chunk in chunks
    )


@pytest.fixture
def keyed_plan(monkeypatch, capsys):
    """Return a callable that reads the captured physical plan of the latest generation fact build."""

    def build_and_explain(*args):
        fact_df = generation_fact(*args)
        fact_df.explain()
        return fact_df

    monkeypatch.setitem(candidate.FACT_BUILDERS, GENERATION_FACT, build_and_explain)
    return lambda: capsys.readouterr().out


@pytest.fixture
def draft_key_bytes(monkeypatch):
    """Record the compressed bytes per key of each stored generation fact passed to the mart builder."""
    key_sizes = []
    build_mart = candidate.MART_BUILDERS["mart_daily_generation_mix"]

    def build_mart_spy(fact_df, calendar):
        key_sizes.append(bytes_per_key(fact_df))
        return build_mart(fact_df, calendar)

    monkeypatch.setitem(
        candidate.MART_BUILDERS, "mart_daily_generation_mix", build_mart_spy
    )
    return key_sizes


def test_published_keys_are_compressed(store):
    build(store.warehouse, raw_tables([], GENERATION_MIX_ROWS))
    assert bytes_per_key(store.warehouse.table(GENERATION_FACT).read()) < 21


def test_standalone_fact_is_sorted_before_key_generation(spark, tmp_path, keyed_plan):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2026, 12, 31), date(2027, 1, 1)]
    data_dir = write_tables(
        tmp_path, raw_generation=[generation(slot_timestamp(0, day)) for day in days]
    )
    fact_df = fct_half_hourly_generation(spark, data_dir)
    assert re.search(r"AS generation_key(?s:.*)Sort \[period_date", keyed_plan())
    assert (
        values(
            fact_df.filter("date_key = md5(period_date || ' 00:00:00')"), "period_date"
        )
        == days[1:3]
    )
    assert values(fact_df.filter("date_key IS NULL"), "period_date") == days[::3]


def test_audit_compresses_keys_in_draft_tables(store, draft_key_bytes):
    assert (
        values(audit(store.warehouse, raw_tables([], GENERATION_MIX_ROWS)), "passed")
        == [True] * 54
    )
    assert draft_key_bytes[0] < 21


def test_hold_reasons_use_compressed_draft_tables(spark, tmp_path, draft_key_bytes):
    data_dir = write_tables(
        tmp_path,
        raw_generation=[*GENERATION_MIX_ROWS, generation(slot_timestamp(5), "Fuel 7")],
    )
    assert values(mart_hold_reasons(spark, data_dir), "mart", "test", "failures") == [
        ("mart_daily_generation_mix", "unique", 1),
        ("mart_daily_generation_mix", "unique_combination", 1),
    ]
    assert draft_key_bytes[0] < 21
