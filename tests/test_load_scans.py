"""Tests that staging and loading count rows once and join to their file list only when other files are present."""

from __future__ import annotations

import pytest

from gridmart.domain import INTENSITY, DateRange
from gridmart.plans.backfill import backfill
from gridmart.sources import dealing
from gridmart.sources.table import Table
from tests.support import rows as made
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    slot_timestamp,
    create_dataframe,
    landed_file_row,
    values,
)
from tests.support.scans import with_read_counter

DATE_RANGE = DateRange(DAY, NEXT_DAY)


def files(*rows):
    return create_dataframe("landed_files", list(rows))


@pytest.fixture
def reads_of(spark, monkeypatch):
    """Return a function that creates an accumulator counting rows subsequently read from the table at a path."""

    def track_reads(path):
        read_folders = Table.read_folders
        rows_read = spark.sparkContext.accumulator(0)

        def read_folders_spy(table, folders):
            df = read_folders(table, folders)
            return with_read_counter(df, rows_read) if table.path == path else df

        monkeypatch.setattr(Table, "read_folders", read_folders_spy)
        return rows_read

    return track_reads


def test_backfill_scans_validated_and_raw_rows_once_to_count_and_once_to_write(
    store, reads_of, monkeypatch
):
    store.raw_tables.adopt(
        made.raw_tables(
            [made.national(slot_timestamp(0), grid_id=i % 3) for i in range(6000)]
        )
    )
    monkeypatch.setattr(dealing, "MAX_TASK_ROWS", 3000)
    raw_rows_read = reads_of(f"{store.raw_tables.root}/{INTENSITY.raw_table}")
    validated_rows_read = reads_of(store.zones.validated(INTENSITY).path)
    report_df = backfill(
        store,
        files(landed_file_row(INTENSITY, [made.intensity_record()] * 5)),
        DATE_RANGE,
    )
    assert values(report_df, "rows_deleted", "rows_inserted") == [(2000, 5)]
    assert (raw_rows_read.value, validated_rows_read.value) == (2 * 6000, 2 * 5)


def test_backfill_skips_staged_rows_without_landed_file(store):
    imported_df = create_dataframe(
        INTENSITY.staged_table, [made.staged(slot_timestamp(48), NEXT_DAY, grid_id=9)]
    )
    store.zones.staged(INTENSITY).overwrite(
        imported_df.selectExpr("*", "0 AS file_id", "0 AS record_pos")
    )
    backfill(
        store, files(landed_file_row(INTENSITY, [made.intensity_record()])), DATE_RANGE
    )
    assert values(store.raw_tables.read()[INTENSITY], "grid_id") == [1]


def test_backfill_lands_null_key_files_without_loading_and_loads_duplicate_file_twice(
    store,
):
    file_row = landed_file_row(INTENSITY, [made.intensity_record()])
    null_key_files = [
        file_row | {column: None} for column in ("grid_id", "dataset", "file_date")
    ]
    files_without_records = [
        landed_file_row(INTENSITY, [], grid_id=2),
        landed_file_row(INTENSITY, [], grid_id=3) | {"body": None},
    ]
    report_df = backfill(
        store,
        files(file_row, file_row, *null_key_files, *files_without_records),
        DATE_RANGE,
    )
    assert values(report_df, "grid_id", "days_replaced", "rows_inserted") == [(1, 1, 2)]
    assert values(store.zones.raw.read(), "grid_id") == [1, 1, 1, 2, 3, None]
    assert values(store.zones.validated_files.read(), "grid_id") == [1, 2, 3]
    assert values(store.zones.quarantine.read(), "grid_id", "reason") == [
        (3, "unreadable_file")
    ]
