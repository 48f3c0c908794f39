"""Tests for table storage, scratch directories and readers of externally produced files."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.domain import GENERATION, INTENSITY, DateRange
from gridmart.operators.landing import keep_requested_day
from gridmart.plans.importing import import_folders
from gridmart.plans.load import load_staged_zone
from gridmart.sources import files, scratch
from gridmart.sources.inputs import read_day_files, read_table
from gridmart.sources.staged_files import read_staged_files
from gridmart.sources.table import Table, cluster_by
from tests.support.rows import DAY, NEXT_DAY, slot_timestamp, values


@pytest.fixture
def numbers(spark):
    return lambda values_by_day: spark.createDataFrame(
        pa.table({"day": list(values_by_day), "n": list(values_by_day.values())})
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), "n bigint, day date", ("day",))


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == [("n", "bigint"), ("day", "date")]
    assert table.read().isEmpty() and table.read({DAY}).isEmpty()


def test_replace_days_preserves_other_partitions_and_overwrite_drops_them(
    table, numbers
):
    table.overwrite(numbers({DAY: 1, NEXT_DAY: 2}))
    table.replace_days(numbers({NEXT_DAY: 3}))
    assert values(table.read(), "n") == [1, 3]
    assert values(table.read({DAY, date(2020, 1, 1)}), "n") == [1]

    table.overwrite(numbers({NEXT_DAY: 4}))
    assert values(table.read(), "n") == [4]


def test_replace_days_clears_covered_partition_without_new_rows(table, numbers):
    table.overwrite(numbers({DAY: 1, NEXT_DAY: 2}))
    table.replace_days(table.read().where("n > 5"), covering={DAY})
    assert values(table.read(), "n") == [2]


def test_scratch_dir_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, numbers
):
    other_scratch_df = scratch.Scratch(spark).keep(numbers({DAY: 1}))
    with scratch.Scratch(spark) as scratch_dir:
        (path,) = (
            Path(uri.removeprefix("file://"))
            for uri in scratch_dir.keep(numbers({DAY: 2})).inputFiles()
        )
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert values(other_scratch_df, "n") == [1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        conf = {"spark.master": "yarn"}
        sparkContext = type(
            "Context", (), {"getCheckpointDir": staticmethod(lambda: None)}
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(FakeClusterSession, "test")


def test_create_text_raises_if_file_exists(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/record", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/record", "second")
    assert files.read_text(spark, f"{tmp_path}/record") == "first"


def test_daily_json_files_are_read_by_grid_dataset_and_day(spark, tmp_path):
    for grid_id, dataset, day in [
        (1, INTENSITY, DAY),
        (1, INTENSITY, NEXT_DAY),
        (22, GENERATION, DAY),
    ]:
        folder = tmp_path / str(grid_id) / dataset.name
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{day}.json").write_text(f"[\n{grid_id}\n]")
        (folder / "notes.json").write_text("[]")

    columns = ("grid_id", "dataset", "file_date", "body")
    assert values(
        read_day_files(spark, str(tmp_path), DateRange(date(2026, 3, 1), DAY)), *columns
    ) == [
        (1, INTENSITY.name, DAY, "[\n1\n]"),
        (22, GENERATION.name, DAY, "[\n22\n]"),
    ]
    single_grid_df = read_day_files(spark, str(tmp_path / "1"), grid_id=5)
    assert values(single_grid_df, "grid_id", "file_date") == [(5, DAY), (5, NEXT_DAY)]
    assert read_day_files(spark, str(tmp_path / "nowhere")).isEmpty()


def test_zero_byte_daily_file_is_marked_as_failed_fetch(spark, tmp_path):
    (tmp_path / INTENSITY.name).mkdir()
    (tmp_path / INTENSITY.name / f"{DAY}.json").touch()
    (tmp_path / INTENSITY.name / f"{NEXT_DAY}.json").write_text("[]")
    landed_df = keep_requested_day(read_day_files(spark, str(tmp_path), grid_id=1))
    assert values(landed_df, "file_date", "status") == [
        (DAY, "failed"),
        (NEXT_DAY, "empty"),
    ]


def test_read_table_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, odd_dir, INTENSITY.raw_table)
    assert session.conf.getAll == conf_before


def test_cluster_by_splits_large_day_across_partitions(spark):
    df = spark.range(0, 20_000, numPartitions=1).withColumn("day", F.lit(DAY))
    partition_assignments = [
        cluster_by(df, ["day"], n_rows).select("id", F.spark_partition_id()).collect()
        for n_rows in (1, 10**9)
    ]
    is_split = [
        len({partition_id for _, partition_id in rows}) > 1
        for rows in partition_assignments
    ]
    assert is_split == [False, spark.sparkContext.defaultParallelism > 3]


def write_day_file(folder, day, *actuals):
    row = {
        "from": slot_timestamp(0, day),
        "to": slot_timestamp(1, day),
        "intensity.forecast": 1,
        "intensity.index": "low",
    }
    folder.mkdir(parents=True, exist_ok=True)
    pd.DataFrame([row | {"intensity.actual": actual} for actual in actuals]).to_parquet(
        folder / f"{day}.parquet"
    )


def test_daily_files_without_grid_column_use_given_grid_id(spark, tmp_path, caplog):
    for day, actuals in [(date(2026, 3, 1), [5]), (DAY, [7, None]), (NEXT_DAY, [9])]:
        write_day_file(tmp_path, day, *actuals)
    # Only Spark can resolve a ViewFS mount table, so this path forces Parquet footers to be read through Spark.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.staged.link./days", tmp_path.as_uri()
    )
    for path in (str(tmp_path), "viewfs://staged/days"):
        staged_df = read_staged_files(
            spark, path, INTENSITY, DateRange(date(2026, 3, 29)), grid_id=4
        )
        rows = values(staged_df, "grid_id", "file_date", "intensity_actual")
        assert rows == [(4, DAY, 7), (4, DAY, None), (4, NEXT_DAY, 9)]
        assert f"{path} for 2026-03-29" in caplog.text
    with pytest.raises(ValueError, match="grid"):
        read_staged_files(spark, str(tmp_path), INTENSITY)


def test_reimporting_one_grid_preserves_other_grids(store, tmp_path, caplog):
    for grid_id, day in [(1, date(2026, 3, 29)), (1, NEXT_DAY), (2, NEXT_DAY)]:
        write_day_file(tmp_path / "grids" / str(grid_id) / INTENSITY.name, day, grid_id)
    report_df = import_folders(store.zones, str(tmp_path / "grids")).where(
        F.col("dataset") == INTENSITY.name
    )
    assert [
        row[-1] for row in values(report_df, "grid_id", "file_date", "row_count")
    ] == [1, 0, 1, 1]
    assert (
        f"Nothing is staged of {INTENSITY.name} for {DAY} in 1 grid(s), such as 1"
        in caplog.text
    )

    write_day_file(tmp_path / "grids" / "2" / INTENSITY.name, NEXT_DAY, 20, None)
    import_folders(store.zones, str(tmp_path / "grids" / "2"), grid_id=2)
    load_staged_zone(store.zones, store.raw_tables)
    assert values(store.raw_tables.read()[INTENSITY], "grid_id", "actual") == [
        (1, 1),
        (1, 1),
        (2, 20),
        (2, None),
    ]


def test_staged_files_with_inferred_types_are_read_into_common_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("gridmart.sources.staged_files._footer_of_content")
    for grid_id, day, actuals in [
        (1, DAY, [2**53 + 1]),
        (2, DAY, [7, None]),
        (3, DAY, [None]),
        (1, NEXT_DAY, [9]),
    ]:
        folder = tmp_path / "staged files" / f"file_date={day}"
        folder.mkdir(parents=True, exist_ok=True)
        row = {
            "grid_id": grid_id,
            "from": "a",
            "to": "b",
            "intensity.forecast": 1,
            "intensity.index": "low",
        }
        pd.DataFrame(
            [row | {"intensity.actual": actual} for actual in actuals]
        ).to_parquet(folder / f"{grid_id}.parquet")
    (folder / "broken.parquet").write_text(
        "A file of a day that is not asked for is never opened."
    )

    staged_df = read_staged_files(
        spark, str(folder.parent), INTENSITY, DateRange(date(2026, 3, 1), DAY)
    )
    assert dict(staged_df.dtypes)["intensity_actual"] == "bigint"
    assert values(staged_df, "grid_id", "intensity_actual") == [
        (1, 2**53 + 1),
        (2, 7),
        (2, None),
        (3, None),
    ]
    assert read_staged_files(
        spark, str(folder.parent), INTENSITY, DateRange(last=date(2020, 1, 1))
    ).isEmpty()
