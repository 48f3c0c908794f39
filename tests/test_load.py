"""Tests that staged file loads and backfills are idempotent, atomic and safe to interrupt."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark import TaskContext

from gridmart.domain import GENERATION, INTENSITY, REGIONAL, DateRange
from gridmart.plans.backfill import backfill
from gridmart.sources import files
from tests.support import rows
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    slot_timestamp,
    create_dataframe,
    generation,
    national,
    staged,
    create_staged_tables,
    values,
)

EXISTING_ROWS = [
    (1, slot_timestamp(0), 1),
    (1, slot_timestamp(48), 2),
    (1, "n/a", 3),
    (2, slot_timestamp(0), 4),
]


@pytest.fixture
def raw_tables(store):
    readings = [
        national(timestamp, forecast, grid_id=grid_id)
        for grid_id, timestamp, forecast in EXISTING_ROWS
    ]
    store.raw_tables.adopt(
        rows.raw_tables(readings, [generation(slot_timestamp(0), "wind")])
    )
    return store.raw_tables


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that interrupts a load just before it commits, after `after_commits` successful commits."""

    def inject_failure(after_commits=0):
        create_text = files.create_text
        countdown = iter(range(after_commits, -100, -1))

        def failing_create_text(*args):
            if next(countdown) == 0:
                raise InterruptedError
            create_text(*args)

        monkeypatch.setattr(files, "create_text", failing_create_text)

    return inject_failure


def read_forecasts(raw_tables):
    return values(raw_tables.read()[INTENSITY], "grid_id", "from_date", "forecast")


def fuels(raw_tables):
    return values(raw_tables.read()[GENERATION], "grid_id", "fuel")


def test_load_overwrites_matching_grid_and_day_idempotently(raw_tables):
    next_day_files = raw_tables.read(days={NEXT_DAY})[INTENSITY].inputFiles()
    for _ in range(2):
        raw_tables.load(
            create_staged_tables(
                [
                    staged(slot_timestamp(1)),
                    staged(slot_timestamp(1)),
                    staged(slot_timestamp(48)),
                ]
            )
        )
        assert read_forecasts(raw_tables) == [
            (1, slot_timestamp(1), 200),
            (1, slot_timestamp(1), 200),
            *EXISTING_ROWS[1:],
        ]
    assert fuels(raw_tables) == [(1, "wind")]
    assert raw_tables.read(days={NEXT_DAY})[INTENSITY].inputFiles() == next_day_files


def test_new_rows_get_higher_ids_and_load_timestamp(raw_tables):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    load = raw_tables.load(
        create_staged_tables(
            [staged(slot_timestamp(slot), grid_id=3) for slot in range(20)]
        )
    )
    sorted_rows = values(raw_tables.read()[INTENSITY], "id", "load_no", "loaded_at")
    assert len({row[0] for row in sorted_rows}) == 24
    assert [load_no for _, load_no, _ in sorted_rows] == [1] * 4 + [load.number] * 20
    assert started_at <= sorted_rows[-1][2] <= started_at + timedelta(minutes=5)


def test_late_arriving_grid_does_not_rewrite_existing_files(raw_tables):
    files_before = set(raw_tables.read()[INTENSITY].inputFiles())
    raw_tables.load(create_staged_tables([staged(slot_timestamp(0), grid_id=3)]))
    assert files_before < set(raw_tables.read()[INTENSITY].inputFiles())
    assert raw_tables.unused_folders() == []


def test_partition_is_compacted_when_folder_limit_is_exceeded(raw_tables, monkeypatch):
    monkeypatch.setattr("gridmart.plans.load.MAX_FOLDERS_PER_DAY", 2)
    folder_counts = []
    for grid_id in (3, 4):
        load = raw_tables.load(
            create_staged_tables([staged(slot_timestamp(0), grid_id=grid_id)])
        )
        folder_counts.append(
            sum(
                folder.endswith(str(DAY))
                for folder in load.folders[INTENSITY.raw_table]
            )
        )
    assert folder_counts == [2, 1]
    assert read_forecasts(raw_tables) == [
        *EXISTING_ROWS,
        (3, slot_timestamp(0), 200),
        (4, slot_timestamp(0), 200),
    ]


def test_reloading_grid_rewrites_only_its_bucket_in_large_partition(store, monkeypatch):
    monkeypatch.setattr("gridmart.plans.load.ROWS_PER_BUCKET", 10)
    store.raw_tables.adopt(
        rows.raw_tables(
            [national(slot_timestamp(0), 1, grid_id=grid_id) for grid_id in range(40)]
        )
    )
    files_before = set(store.raw_tables.read()[INTENSITY].inputFiles())
    store.raw_tables.load(create_staged_tables([staged(slot_timestamp(0), grid_id=7)]))
    assert (
        len(files_before) == 4
        and len(files_before - set(store.raw_tables.read()[INTENSITY].inputFiles()))
        == 1
    )
    assert read_forecasts(store.raw_tables) == [
        (grid_id, slot_timestamp(0), 200 if grid_id == 7 else 1)
        for grid_id in range(40)
    ]


def test_load_warns_about_missing_staged_days_per_dataset(store, caplog):
    store.raw_tables.load(
        create_staged_tables([staged(slot_timestamp(0))]), DateRange(DAY, NEXT_DAY)
    )
    assert [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ] == [
        f"Nothing is staged of {INTENSITY.name} for {NEXT_DAY}",
        *(
            f"Nothing is staged of {dataset.name} for {DAY}, {NEXT_DAY}"
            for dataset in (GENERATION, REGIONAL)
        ),
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, raw_tables):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    staged_df = create_dataframe(
        INTENSITY.staged_table,
        [staged(slot_timestamp(slot), grid_id=3) for slot in range(40)],
    )
    raw_tables.load(
        {
            INTENSITY: staged_df.coalesce(2).mapInArrow(
                fail_first_attempt, staged_df.schema
            )
        }
    )
    assert read_forecasts(raw_tables) == [
        *EXISTING_ROWS,
        *((3, slot_timestamp(slot), 200) for slot in range(40)),
    ]
    assert len(set(values(raw_tables.read()[INTENSITY], "id"))) == 44


def test_load_filters_by_date_range(raw_tables):
    raw_tables.load(
        create_staged_tables(
            [staged(slot_timestamp(1)), staged(slot_timestamp(49), NEXT_DAY)]
        ),
        DateRange(NEXT_DAY),
    )
    assert read_forecasts(raw_tables) == [
        EXISTING_ROWS[0],
        (1, slot_timestamp(49), 200),
        *EXISTING_ROWS[2:],
    ]


def test_integer_overflow_rolls_back_grid_and_day_in_all_tables(raw_tables, caplog):
    generation_rows = [staged(slot_timestamp(0)), staged(slot_timestamp(0), grid_id=2)]
    load = raw_tables.load(
        create_staged_tables(
            [staged(slot_timestamp(0))],
            generation_rows,
            [staged(slot_timestamp(0), intensity_forecast=2**31)],
        )
    )
    assert read_forecasts(raw_tables) == EXISTING_ROWS
    assert fuels(raw_tables) == [(1, "wind"), (2, "gas")]
    assert load.rolled_back_files == 3
    assert {
        record.levelname for record in caplog.records if "rolled back" in record.message
    } == {"ERROR"}


def test_interrupted_load_leaves_tables_unchanged_and_can_be_retried(
    raw_tables, stop_at_commit
):
    staged_tables = create_staged_tables(
        [staged(slot_timestamp(1))], [staged(slot_timestamp(1))]
    )
    stop_at_commit()
    with pytest.raises(InterruptedError):
        raw_tables.load(staged_tables)
    assert (read_forecasts(raw_tables), fuels(raw_tables)) == (
        EXISTING_ROWS,
        [(1, "wind")],
    )

    raw_tables.load(staged_tables)
    assert (read_forecasts(raw_tables), fuels(raw_tables)) == (
        [(1, slot_timestamp(1), 200), *EXISTING_ROWS[1:]],
        [(1, "gas")],
    )
    active_files = [
        path for df in raw_tables.read().values() for path in df.inputFiles()
    ]
    assert len(raw_tables.unused_folders()) == 4
    assert not [
        folder
        for folder in raw_tables.unused_folders()
        if any(folder in path for path in active_files)
    ]


def test_adopt_raises_if_tables_already_exist(raw_tables):
    with pytest.raises(FileExistsError):
        raw_tables.adopt(rows.raw_tables())


def test_backfill_resumes_from_interrupted_window(store, raw_tables, stop_at_commit):
    start_date = date(2026, 3, 10)
    date_range = DateRange(date(2026, 3, 10), DAY)
    landed_rows = [
        rows.landed_file_row(
            INTENSITY, [rows.intensity_record(slot_timestamp(1, day))], day
        )
        for day in (start_date, DAY, NEXT_DAY)
    ]

    def run_backfill():
        report_df = backfill(
            store, create_dataframe("landed_files", landed_rows), date_range
        )
        return values(
            report_df, "window_start", "window_end", "rows_deleted", "rows_inserted"
        )

    stop_at_commit(after_commits=1)
    with pytest.raises(InterruptedError):
        run_backfill()
    expected = [(start_date, date(2026, 3, 23), 0, 1), (date(2026, 3, 24), DAY, 1, 1)]
    assert run_backfill() == run_backfill() == expected
    assert raw_tables.last_load().number == 3
    assert read_forecasts(raw_tables) == [
        (1, slot_timestamp(1, start_date), 120),
        (1, slot_timestamp(1), 120),
        *EXISTING_ROWS[1:],
    ]

    landed_rows[0]["fetched_at"] += timedelta(days=1)
    run_backfill()
    assert (
        raw_tables.last_load().number == 4
    ), "only the window with a file that was fetched again is repeated"
