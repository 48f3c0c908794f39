"""End-to-end CLI tests, from daily JSON files to a verified mart, including exit codes."""

from __future__ import annotations

import json

import pytest

from gridmart.cli import main
from gridmart.domain import GENERATION, INTENSITY, REGIONAL
from tests.support import rows
from tests.support.rows import (
    DAY,
    slot_timestamp,
    list_data_files,
    national,
    staged,
    values,
    write_tables,
)


@pytest.fixture
def run(store):
    return lambda *args: main([*map(str, args), "--store", store.root])


@pytest.fixture
def day_files(tmp_path):
    records = {
        INTENSITY: rows.intensity_record(),
        GENERATION: rows.generation_mix_record(gas=100),
        REGIONAL: rows.regional_record(rows.region()),
    }
    for dataset, record in records.items():
        (tmp_path / "fetched" / dataset.name).mkdir(parents=True)
        (tmp_path / "fetched" / dataset.name / f"{DAY}.json").write_text(
            json.dumps([record])
        )
    return ["--day-files", tmp_path / "fetched", "--grid-id", 9]


def test_run_respects_skip_flags(run, store, day_files):
    date_args = ["--from-date", DAY, "--to-date", DAY]
    assert run("ingest", *date_args, *day_files) == 0
    assert run("run", *date_args, "--skip-ingest", "--skip-transform") == 0
    assert list_data_files(store.raw_tables.root) and not list_data_files(
        store.warehouse.root
    )

    assert run("run", *date_args, *day_files) == 0
    mart_df = store.warehouse.table("mart_daily_intensity").read()
    assert values(mart_df, "grid_id", "region_id", "avg_forecast_intensity") == [
        (9, 0, 120.0),
        (9, 1, 40.0),
    ]


def test_individual_steps_build_lake_that_reconciles_with_raw_tables(
    run, store, day_files, tmp_path
):
    assert run("publish") == 1
    assert run("ingest", *day_files) == 0
    assert [
        run(step)
        for step in ("validate", "stage", "load", "publish", "curate", "verify")
    ] == [0] * 6
    assert [
        run("freshness", "--run-date", day) for day in ("2026-03-31", "2026-04-01")
    ] == [0, 1]

    revised_dir = write_tables(
        tmp_path, staged_intensity=[staged(slot_timestamp(0), grid_id=9)]
    )
    assert run("publish", "--dataset", INTENSITY.name, "--inputs", revised_dir) == 0
    assert run("verify") == 1
    assert run("load", "--staged-files", f"{store.lake.root}/raw") == 0
    assert run("verify") == 0


def test_held_marts_and_rolled_back_days_exit_with_failure(run, tmp_path):
    input_dir = write_tables(
        tmp_path,
        raw_national_intensity=[
            national(slot_timestamp(0)),
            national(slot_timestamp(0)),
        ],
        staged_intensity=[staged(slot_timestamp(0), intensity_actual=2**31)],
    )
    assert run("adopt", "--inputs", input_dir) == 0
    assert run("load", "--inputs", input_dir) == 1
    assert run("run", "--inputs", input_dir) == 1


def test_nightly_load_backfill_and_stream_overwrite_same_day(
    run, store, tmp_path, capsys
):
    input_args = [
        "--inputs",
        write_tables(
            tmp_path,
            landed_files=[rows.landed_file_row(INTENSITY, [rows.intensity_record()])],
        ),
    ]
    assert run("nightly-load", "--run-date", "2026-03-31", *input_args) == 0
    assert run("backfill", *input_args) == 0
    assert run("stream", "landing", *input_args) == 0
    assert values(store.raw_tables.read()[INTENSITY], "from_date", "load_no") == [
        (slot_timestamp(0), 3)
    ]

    assert run("unused") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_grid_id_filters_input_tables(run, store, tmp_path):
    landed_rows = [
        rows.landed_file_row(INTENSITY, [rows.intensity_record()], grid_id=grid_id)
        for grid_id in (1, 2)
    ]
    assert (
        run(
            "ingest",
            "--inputs",
            write_tables(tmp_path, landed_files=landed_rows),
            "--grid-id",
            2,
        )
        == 0
    )
    assert values(store.zones.raw.read(), "grid_id") == [2]


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "backfill_windows",
                "--inputs",
                odd_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert "window_start" in spark.read.parquet(str(tmp_path / "result")).columns


def test_missing_source_is_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("nightly-load")
    assert "--inputs or --day-files" in capsys.readouterr().err
