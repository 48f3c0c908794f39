"""Counts how often Spark reads the rows of a DataFrame."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that the ``rows_read`` accumulator is incremented for every row a job reads."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
