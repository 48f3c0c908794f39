"""Tests for publishing to the lake, building its curated mart and comparing table versions."""

from __future__ import annotations

import pyarrow as pa
import pytest

from gridmart.domain import INTENSITY
from gridmart.operators.compare import compare_tables
from gridmart.plans.lake import (
    NothingStagedError,
    curate_daily_intensity,
    list_published_files,
    publish,
)
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    slot_timestamp,
    list_data_files,
    create_dataframe,
    staged,
    create_staged_tables,
    values,
)


def publish_readings(lake, *rows):
    publish(lake, {INTENSITY: create_dataframe(INTENSITY.staged_table, list(rows))})


def test_republishing_overwrites_only_matching_date_partitions(store):
    publish_readings(
        store.lake, staged(slot_timestamp(0)), staged(slot_timestamp(48), NEXT_DAY)
    )
    publish_readings(
        store.lake, staged(slot_timestamp(49), NEXT_DAY), staged("n/a", NEXT_DAY)
    )
    assert values(
        list_published_files(store.lake), "file_date", "row_count", "first_from"
    ) == [
        (DAY, 1, slot_timestamp(0)),
        (NEXT_DAY, 2, slot_timestamp(49)),
    ]


def test_nothing_is_published_if_any_selected_dataset_is_empty(store):
    with pytest.raises(NothingStagedError, match="national_generation_mix"):
        publish(
            store.lake,
            create_staged_tables(
                [staged(slot_timestamp(0))], [], [staged(slot_timestamp(0))]
            ),
        )
    assert not list_data_files(store.root)
    with pytest.raises(NothingStagedError):
        curate_daily_intensity(store.lake)


def test_curate_overwrites_mart_and_returns_row_count(store):
    for timestamps, expected_dates in [
        ((slot_timestamp(0), slot_timestamp(1), slot_timestamp(48)), [DAY, NEXT_DAY]),
        ((slot_timestamp(0),), [DAY]),
        (("n/a",), []),
    ]:
        publish_readings(store.lake, *map(staged, timestamps))
        assert curate_daily_intensity(store.lake) == len(expected_dates)
        assert (
            values(store.lake.daily_intensity.read(), "period_date") == expected_dates
        )


def test_metrics_differ_when_outside_tolerance_or_null_on_one_side(spark):
    old_data = {
        "key": [1, 2, 3, 4, 5],
        "a": [1.0, 1.0, None, None, 1.0],
        "b": [1, 1, 1, 1, 1],
    }
    new_data = {
        "key": [1, 2, 3, 4, 6],
        "a": [1.05, 1.2, None, 0.0, 1.0],
        "b": [1, 2, 1, 1, 1],
    }
    versions = {
        "old": spark.createDataFrame(pa.table(old_data)),
        "new": spark.createDataFrame(pa.table(new_data)),
    }
    assert values(
        compare_tables(versions, ["key"], ["a", "b"], 0.1),
        "key",
        "status",
        "differing_metrics",
    ) == [
        (1, "equal", ""),
        (2, "differs", "a,b"),
        (3, "equal", ""),
        (4, "differs", "a"),
        (5, "only_old", ""),
        (6, "only_new", ""),
    ]
