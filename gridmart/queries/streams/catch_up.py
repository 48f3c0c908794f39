"""Queries that stream the input tables into a new store, process all available data and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.domain import GENERATION, INTENSITY, REGIONAL
from gridmart.plans.store import Store
from gridmart.sources.inputs import stream_landed_files, stream_table
from gridmart.sources.scratch import new_scratch_path
from gridmart.streaming.alerts import MissAlertStream
from gridmart.streaming.landing import LandingStream
from gridmart.streaming.pairs import IntensityMixStream
from gridmart.streaming.upserts import DailyIntensityStream, RegionalMixStream


def stream_landed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and load daily files as they land, and report the status of each file."""
    job = LandingStream(
        Store.in_scratch(spark).raw_tables, new_scratch_path(spark, "stream")
    )
    job.start(stream_landed_files(spark, data_dir)).awaitTermination()
    return job.report()


def stream_daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the national daily intensity aggregates as readings and revisions arrive."""
    job = DailyIntensityStream(spark, new_scratch_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, INTENSITY.raw_table)).awaitTermination()
    return job.table.read().drop("bucket")


def stream_upsert_regional_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming regional mix rows, keeping one row per period, region and fuel."""
    job = RegionalMixStream(spark, new_scratch_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, REGIONAL.raw_table)).awaitTermination()
    return job.table.read().drop("period_date", "bucket")


def stream_intensity_mix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the national intensity and generation mix streams by half-hour period."""
    job = IntensityMixStream(spark, new_scratch_path(spark, "stream"))
    streams = [
        stream_table(spark, data_dir, dataset.raw_table)
        for dataset in (INTENSITY, GENERATION)
    ]
    job.start(*streams).awaitTermination()
    return job.read()


def stream_forecast_miss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per episode of three or more half-hour periods with a large national forecast error."""
    job = MissAlertStream(spark, new_scratch_path(spark, "stream"))
    job.start(stream_table(spark, data_dir, INTENSITY.raw_table)).awaitTermination()
    return job.table.read().drop("episode_date", "bucket")
