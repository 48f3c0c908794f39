"""Partitioning helpers that size tasks by row count.

Partitioned writes and some aggregations sort rows in memory. Spark sizes tasks by compressed bytes, and
readings compress so well that a normally sized task can hold gigabytes of uncompressed data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TASK_ROWS = 1_000_000
_MIN_TASK_ROWS = 50_000
# Opening an output file takes about as long as writing this many rows.
_FILE_COST_ROWS = 5_000
# Minimum shuffle size of a hash value, since hashes do not compress.
_HASH_BYTES = 8

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that respects `MAX_TASK_ROWS`, rounded up to a multiple of the cores given enough rows."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = -(-n_rows // MAX_TASK_ROWS)
    return max(
        1, min_tasks, min(-(-min_tasks // cores) * cores, n_rows // _MIN_TASK_ROWS)
    )


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Limit scan and shuffle tasks to roughly `MAX_TASK_ROWS` rows for tables of up to ``n_rows`` rows.

    Unlike repartitioning, this adds no shuffle and preserves map-side aggregation. It overrides session-wide
    configs until the block exits, except those that already produce smaller tasks.
    """
    n_tasks = compute_task_count(spark, n_rows)
    task_bytes = MAX_TASK_ROWS * _HASH_BYTES
    overrides = {}
    if n_tasks > int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        overrides[_MIN_SCAN_PARTITIONS_CONF] = n_tasks
    if n_tasks > int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)):
        overrides[_SHUFFLE_PARTITIONS_CONF] = n_tasks
    if n_rows > MAX_TASK_ROWS and task_bytes < _parse_byte_size(
        spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF, None) or "64m"
    ):
        overrides[_ADVISORY_PARTITION_SIZE_CONF] = task_bytes
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_for_write(
    df: DataFrame,
    partition_cols: Sequence[str],
    counts_df: DataFrame | None = None,
    colocate_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Repartition rows into evenly sized tasks that each write to few output partitions.

    The partitions defined by ``partition_cols`` get consecutive offset ranges, which are split evenly across tasks:
    small partitions share a task and large ones span several. ``counts_df`` holds the row ``count`` per partition
    and is computed from ``df`` by default. Within a partition, rows with equal ``colocate_by`` values go to the same
    task. By default, blocks of consecutive ids are colocated, since adjacent rows compress well.
    """
    spark = df.sparkSession
    counts_df = df.groupBy(*partition_cols).count() if counts_df is None else counts_df
    sorted_counts = counts_df.toArrow().sort_by(
        [(name, "ascending") for name in partition_cols]
    )
    *start_offsets, total_cost = accumulate(
        (count + _FILE_COST_ROWS for count in sorted_counts["count"].to_pylist()),
        initial=0,
    )
    n_tasks = compute_task_count(spark, total_cost)
    if n_tasks == 1:
        return df.repartition(1)

    span_columns = {
        f"span_{name}": sorted_counts[name] for name in (*partition_cols, "count")
    } | {"span_start": start_offsets}
    spans_df = F.broadcast(spark.createDataFrame(pa.table(span_columns)))
    joined_df = df.join(
        spans_df,
        [F.col(name).eqNullSafe(F.col(f"span_{name}")) for name in partition_cols],
        "left",
    )
    key_hash = F.xxhash64(
        *(
            colocate_by
            or ([F.shiftright("id", 10)] if "id" in df.columns else df.columns)
        )
    )
    offset = F.coalesce(
        F.col("span_start") + F.pmod(key_hash, F.col("span_count")),
        F.pmod(key_hash, F.lit(total_cost)),
    )
    task_id = (offset * (n_tasks / total_cost)).cast("int").alias("task")
    return (
        joined_df.select(*df.columns, task_id)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def _parse_byte_size(size: str) -> int:
    digits, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(digits) * 1024 ** "bkmgtp".index(unit or "b")
