"""Tests that the row count per task is bounded regardless of compression ratio."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridmart.domain import INTENSITY
from gridmart.plans import candidate
from gridmart.queries.quality.checks import mart_hold_reasons
from gridmart.sources import dealing
from gridmart.sources.table import KEYED_FILE_OPTIONS
from tests.support import rows as made
from tests.support.rows import slot_timestamp, list_data_files, create_dataframe, values


def get_file_row_counts(directory):
    return [pq.read_metadata(path).num_rows for path in list_data_files(directory)]


def get_partition_row_counts(df):
    return values(
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )


def test_large_day_is_imported_and_rewritten_in_bounded_tasks(
    spark, store, monkeypatch
):
    monkeypatch.setattr(dealing, "MAX_TASK_ROWS", 10_000)
    reading_df = create_dataframe(
        INTENSITY.raw_table, [made.national(slot_timestamp(0))]
    ).drop("id", "grid_id")
    existing_df = (
        spark.range(0, 100_000, numPartitions=1)
        .withColumn("grid_id", F.col("id") % 10)
        .crossJoin(reading_df)
    )
    initial_load = store.raw_tables.adopt({INTENSITY: existing_df})
    incremental_load = store.raw_tables.load(
        made.create_staged_tables([made.staged(slot_timestamp(0))])
    )
    for load, n_rows in [(initial_load, 100_000), (incremental_load, 90_001)]:
        row_counts = get_file_row_counts(
            f"{store.raw_tables.root}/{INTENSITY.raw_table}/{load.attempt}"
        )
        assert sum(row_counts) == n_rows and max(row_counts) < 20_000


def test_repartition_preserves_rows_in_null_and_uncounted_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(dealing, "MAX_TASK_ROWS", 3_000)
    df = spark.range(90).withColumn("part", F.nullif(F.col("id") % 3, F.lit(0)))
    repartitioned_df = dealing.repartition_for_write(
        df, ["part"], df.filter("id % 3 < 2").groupBy("part").count()
    )
    assert repartitioned_df.columns == df.columns and values(
        repartitioned_df, "id", "part"
    ) == values(df, "id", "part")


def test_hold_reasons_scan_and_aggregate_large_fact_in_bounded_tasks(
    spark, tmp_path, monkeypatch
):
    def build_mart_spy(fact_df, calendar):
        partition_row_counts.extend(
            [
                get_partition_row_counts(fact_df),
                get_partition_row_counts(
                    fact_df.select(F.xxhash64("generation_key")).distinct()
                ),
            ]
        )
        return build_mart(fact_df, calendar)

    partition_row_counts = []
    build_mart = candidate.MART_BUILDERS["mart_daily_generation_mix"]
    monkeypatch.setitem(
        candidate.MART_BUILDERS, "mart_daily_generation_mix", build_mart_spy
    )
    monkeypatch.setitem(KEYED_FILE_OPTIONS, "maxRecordsPerFile", "1000")
    monkeypatch.setattr(dealing, "MAX_TASK_ROWS", 1_000)
    n_rows = 3_000 * max(8, spark.sparkContext.defaultParallelism)
    generation_rows = [
        made.generation(slot_timestamp(i % 48), grid_id=i // 48)
        for i in [*range(n_rows), 5]
    ]
    reasons_df = mart_hold_reasons(
        spark, made.write_tables(tmp_path, raw_generation=generation_rows)
    )
    assert values(reasons_df, "test", "failures") == [
        ("unique", 1),
        ("unique_combination", 1),
    ]
    scan_row_counts, shuffle_row_counts = partition_row_counts
    assert sum(scan_row_counts) == n_rows + 1 and max(scan_row_counts) < 2_000
    assert sum(shuffle_row_counts) == n_rows and max(shuffle_row_counts) < 2_000


@pytest.mark.parametrize(
    "tasks, size, inside", [("7", "1GB", "8000000"), ("99999", "2m", "2m")]
)
def test_bounded_tasks_keeps_stricter_settings_and_restores_conf_on_failure(
    spark, tasks, size, inside
):
    session = spark.newSession()
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set(size_key, size)
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), dealing.bounded_tasks(
        session, 5_000 * dealing.MAX_TASK_ROWS
    ):
        assert int(session.conf.get("spark.sql.shuffle.partitions")) >= max(
            5_000, int(tasks)
        )
        assert session.conf.get(size_key) == inside
        raise InterruptedError
    assert session.conf.getAll == original_conf
