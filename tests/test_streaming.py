"""Tests that streaming jobs match the batch result despite out-of-order data and mid-batch failures."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridmart.domain import INTENSITY, REGIONAL
from gridmart.operators.conform import conform, filter_valid_periods
from gridmart.plans.load import RawTables
from gridmart.queries.definitions import get_definition
from gridmart.sources.inputs import stream_table
from gridmart.streaming.alerts import MissAlertStream
from gridmart.streaming.landing import LandingStream
from gridmart.streaming.pairs import IntensityMixStream
from gridmart.streaming.upserts import DailyIntensityStream, RegionalMixStream
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import (
    NEXT_DAY,
    create_arrow_table,
    slot_timestamp,
    list_data_files,
    create_dataframe,
    intensity_record,
    landed_file_row,
    national,
    regional,
    values,
)

NATIONAL_RAW_TABLE = INTENSITY.raw_table


def landing_stream(spark, root):
    return LandingStream(RawTables(spark, f"{root}/raw_tables"), root)


def join_in_tiny_blocks(spark, root):
    return IntensityMixStream(spark, root, block_rows=2)


# Maps each query definition to (job factory, source table names, result reader).
STREAMING_JOBS = {
    "stream_landed_to_raw": (landing_stream, ["landed_files"], LandingStream.report),
    "stream_daily_intensity": (
        DailyIntensityStream,
        [NATIONAL_RAW_TABLE],
        lambda job: job.table.read(),
    ),
    "stream_upsert_regional_mix": (
        RegionalMixStream,
        ["raw_regional"],
        lambda job: job.table.read(),
    ),
    "stream_intensity_mix_join": (
        join_in_tiny_blocks,
        [NATIONAL_RAW_TABLE, "raw_generation"],
        IntensityMixStream.read,
    ),
    "stream_forecast_miss_alerts": (
        MissAlertStream,
        [NATIONAL_RAW_TABLE],
        lambda job: job.table.read(),
    ),
}


class StreamingSourceDirectory:
    """A directory of Parquet tables used as streaming file sources."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, table_name, arrow_table):
        folder = self.folder / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir()))}.parquet")

    def catch_up(self, job, *table_names):
        """Run the job over all available input, one file per micro-batch."""
        streams = [
            stream_table(self.spark, str(self.folder), table_name, batch_bytes=1)
            for table_name in table_names
        ]
        job.start(*streams).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingSourceDirectory(spark, tmp_path / "feed")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_restart(
    spark, odd_dir, feed, tmp_path, monkeypatch, name
):
    make_job, table_names, read_result = STREAMING_JOBS[name]
    job = make_job(spark, str(tmp_path / "job"))

    def write_chunk(chunk_index):
        for table_name in table_names:
            arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
            feed.deliver(
                table_name,
                arrow_table.take(
                    Random(table_name).sample(
                        range(len(arrow_table)), len(arrow_table)
                    )[chunk_index::3]
                ),
            )

    def fail_before_checkpoint(
        self, batch_df, batch_id, handle_batch=type(job).handle_batch
    ):
        handle_batch(self, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    write_chunk(0)
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(type(job), "handle_batch", fail_before_checkpoint)
        feed.catch_up(job, *table_names)
    write_chunk(2)
    feed.catch_up(job, *table_names)

    expected = run_sql(get_definition(name), odd_dir)
    assert_same_rows(read_result(job).select(expected.column_names), expected)


def test_revised_reading_is_upserted_without_rewriting_other_partitions(
    spark, feed, tmp_path
):
    job = DailyIntensityStream(spark, str(tmp_path / "job"))
    feed.deliver(
        NATIONAL_RAW_TABLE,
        create_arrow_table(
            NATIONAL_RAW_TABLE,
            [
                national(slot_timestamp(0), actual=5),
                national(slot_timestamp(48), actual=6),
            ],
        ),
    )
    feed.catch_up(job, NATIONAL_RAW_TABLE)
    next_day_files = job.table.read({NEXT_DAY}).inputFiles()

    feed.deliver(
        NATIONAL_RAW_TABLE,
        create_arrow_table(
            NATIONAL_RAW_TABLE, [national(slot_timestamp(0), actual=None)]
        ),
    )
    feed.deliver(
        NATIONAL_RAW_TABLE, create_arrow_table(NATIONAL_RAW_TABLE, [national("n/a")])
    )
    feed.catch_up(job, NATIONAL_RAW_TABLE)
    assert values(job.table.read(), "periods_count", "max_actual_intensity") == [
        (1, 6),
        (1, None),
    ]
    assert job.table.read({NEXT_DAY}).inputFiles() == next_day_files


def test_late_rows_rewrite_only_their_bucket_and_folder_count_stays_bounded(
    spark, tmp_path
):
    job = RegionalMixStream(spark, str(tmp_path))

    def process_batch(batch_id, grid_ids):
        batch_df = create_dataframe(
            REGIONAL.raw_table,
            [
                regional(slot_timestamp(0), perc=batch_id, grid_id=grid_id)
                for grid_id in grid_ids
            ],
        )
        job.handle_batch(filter_valid_periods(conform(batch_df, REGIONAL)), batch_id)
        return list_data_files(job.root)

    initial_files = process_batch(0, range(20))
    files_per_batch = [process_batch(batch_id, [7]) for batch_id in range(1, 6)]
    assert {len({path.parent for path in files}) for files in files_per_batch} == {
        len(initial_files) + 1
    }
    assert (
        len(initial_files) >= 8 and len(initial_files - files_per_batch[-1]) == 2
    ), "one cell of the journal and one of the table"
    assert values(job.table.read(), "version_count", "fuel_percentage") == [
        (1, 0)
    ] * 19 + [(6, 5)]


def test_late_forecast_miss_merges_two_multi_day_episodes(spark, feed, tmp_path):
    job = MissAlertStream(spark, str(tmp_path / "job"))
    forecast_misses = [
        national(slot_timestamp(slot), 100, 140) for slot in range(-240, 241, 2) if slot
    ]
    feed.deliver(
        NATIONAL_RAW_TABLE, create_arrow_table(NATIONAL_RAW_TABLE, forecast_misses)
    )
    feed.catch_up(job, NATIONAL_RAW_TABLE)
    assert values(job.table.read(), "missed_periods") == [120, 120]

    feed.deliver(
        NATIONAL_RAW_TABLE,
        create_arrow_table(NATIONAL_RAW_TABLE, [national(slot_timestamp(0), 100, 0)]),
    )
    feed.catch_up(job, NATIONAL_RAW_TABLE)
    assert values(
        job.table.read(), "episode_from", "episode_to", "missed_periods", "worst_error"
    ) == [(datetime(2026, 3, 25), datetime(2026, 4, 4, 0, 30), 241, 100)]


def test_refetched_file_overwrites_its_day(spark, feed, tmp_path):
    job = landing_stream(spark, str(tmp_path / "job"))
    for body in (
        [intensity_record(forecast=1), "junk"],
        [intensity_record(forecast=2)],
    ):
        feed.deliver(
            "landed_files",
            create_arrow_table("landed_files", [landed_file_row(INTENSITY, body)]),
        )
        feed.catch_up(job, "landed_files")
    assert values(job.report(), "rejected_records", "rows_loaded", "forecast_sum") == [
        (0, 1, 2)
    ]
