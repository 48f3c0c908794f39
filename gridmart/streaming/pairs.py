"""Joins the national intensity and generation mix feeds as they arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmart.domain import GENERATION, INTENSITY
from gridmart.operators.conform import conform_all, union_valid_periods
from gridmart.operators.frames import join_lookup
from gridmart.sources.scratch import Scratch
from gridmart.sources.table import Table
from gridmart.streaming.journal import PartitionedStateTable, start

_FEEDS = {"intensity": INTENSITY.raw_table, "generation": GENERATION.raw_table}
_PERIOD_KEY = ["period_from", "grid_id", "period_date"]
_BLOCK_KEY = [*_PERIOD_KEY, *(f"{feed}_block" for feed in _FEEDS)]
_VALUES_SCHEMA = (
    "grid_id bigint, period_from timestamp_ntz, forecast_intensity int, actual_intensity int, "
    "fuel_type string, fuel_percentage float"
)


@dataclass(frozen=True)
class IntensityMixStream:
    """Joins intensity and mix rows for the same half-hour period that were loaded within ``max_hours_apart``.

    Spark's stream-stream join would either keep unbounded state for both feeds or drop matches from files
    that arrive out of order. Instead, each batch recomputes the join for the partitions it affects.

    Duplicate rows each produce their own matches. If a feed has more than ``block_rows`` rows for one period,
    they are salted into blocks to spread the skewed join key across tasks.
    """

    spark: SparkSession
    root: str
    max_hours_apart: int = 48
    block_rows: int = 2000

    def read(self) -> DataFrame:
        """Read all joined rows written so far."""
        return self._pairs.read().drop("period_date", "bucket")

    def start(
        self,
        raw_national: DataFrame,
        raw_generation: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the streams of both raw tables, resuming from the checkpoint."""
        stream_df = union_valid_periods(
            conform_all({INTENSITY: raw_national, GENERATION: raw_generation})
        )
        return start(
            stream_df.filter(F.col("loaded_at").isNotNull()),
            self.root,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the state and recompute the join for the affected partitions."""
        schema = (
            f"raw_table string, id bigint, loaded_at timestamp_ntz, {_VALUES_SCHEMA}"
        )
        state = PartitionedStateTable(self.spark, f"{self.root}/journal", schema)
        partitions, state_df = state.fold(batch_df, batch_id)
        with Scratch(self.spark) as scratch:
            state_df = self._with_block_counts(state_df, scratch)
            readings = _replicate_across_blocks(
                state_df, "intensity", "forecast_intensity", "actual_intensity"
            )
            joined_df = readings.join(
                _replicate_across_blocks(
                    state_df, "generation", "fuel_type", "fuel_percentage"
                ),
                _BLOCK_KEY,
            )
            load_time_diff = F.abs(
                F.col("intensity_loaded_at") - F.col("generation_loaded_at")
            )
            within_tolerance = load_time_diff <= F.make_dt_interval(
                hours=F.lit(self.max_hours_apart)
            )
            state.publish(self._pairs, joined_df.filter(within_tolerance), partitions)

    @property
    def _pairs(self) -> Table:
        schema = f"intensity_id bigint, generation_id bigint, {_VALUES_SCHEMA}, period_date date, bucket int"
        return Table(
            self.spark, f"{self.root}/pairs", schema, ("period_date", "bucket")
        )

    def _with_block_counts(self, df: DataFrame, scratch: Scratch) -> DataFrame:
        """Add each feed's highest block index for the row's period, which is 0 unless the key is skewed."""
        last_block_cols = {
            f"last_{feed}_block": F.floor(
                F.count_if(F.col("raw_table") == table) / self.block_rows
            )
            for feed, table in _FEEDS.items()
        }
        periods = df.groupBy(*_PERIOD_KEY).agg(
            *(expr.alias(name) for name, expr in last_block_cols.items())
        )
        skewed_keys = scratch.keep(periods.filter(F.greatest(*last_block_cols) > 0))
        return join_lookup(df, skewed_keys, _PERIOD_KEY, "left").fillna(
            0, list(last_block_cols)
        )


def _replicate_across_blocks(df: DataFrame, feed: str, *value_cols: str) -> DataFrame:
    """Salt one feed's rows into blocks and replicate each row for every block of the other feed."""
    (other_feed,) = _FEEDS.keys() - {feed}
    return df.filter(F.col("raw_table") == _FEEDS[feed]).select(
        *_PERIOD_KEY,
        F.pmod(F.xxhash64("id"), F.col(f"last_{feed}_block") + 1).alias(
            f"{feed}_block"
        ),
        F.explode(F.sequence(F.lit(0), f"last_{other_feed}_block")).alias(
            f"{other_feed}_block"
        ),
        *(F.col(name).alias(f"{feed}_{name}") for name in ("id", "loaded_at")),
        *value_cols,
    )
