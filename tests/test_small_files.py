"""Tests that daily files for many grids are listed and read on the executors."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from gridmart.domain import INTENSITY, DateRange
from gridmart.sources.staged_files import read_grid_folders
from tests.support.rows import DAY, NEXT_DAY, slot_timestamp, values


def test_executor_read_matches_spark_scan_without_upfront_file_listing(spark, tmp_path):
    root = tmp_path / "all grids"
    actuals = [
        [2**53 + 1, None],
        [7.0, float("nan"), -2.5],
        [None],
        pa.array([], pa.int32()),
        list(range(40_000)),
    ]
    for grid_id, grid_actuals in enumerate(actuals, start=-1):
        folder = root / str(grid_id) / INTENSITY.name
        folder.mkdir(parents=True)
        row = {
            "from": slot_timestamp(0),
            "to": slot_timestamp(1),
            "intensity.forecast": 1,
            "intensity.index": "low",
        }
        columns = {
            name: pa.repeat(value, len(grid_actuals)) for name, value in row.items()
        } | {"intensity.actual": grid_actuals}
        for day in (date(2026, 3, 1), DAY):
            pq.write_table(pa.table(columns), folder / f"{day}.parquet")
        (folder / f"{NEXT_DAY}.parquet").write_text(
            "A file of a day that is not asked for is never opened."
        )
    (root / "99").mkdir()
    (root / "notes").mkdir()

    # Only Spark can resolve a ViewFS mount table, so this path forces the fallback to a Spark file scan.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.grids.link./in", tmp_path.as_uri()
    )
    executor_dfs, scan_dfs = (
        read_grid_folders(spark, path, INTENSITY, DateRange(last=DAY))
        for path in (str(root), f"viewfs://grids/in/{root.name}")
    )
    assert [df.count() for df in executor_dfs] == [10, 80_012]
    for actual_df, expected_df in zip(executor_dfs, scan_dfs):
        assert not actual_df.inputFiles() and actual_df.dtypes == expected_df.dtypes
        assert values(actual_df, *actual_df.columns) == values(
            expected_df, *actual_df.columns
        )
