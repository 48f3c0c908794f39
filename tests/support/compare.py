"""Helpers for comparing a query's result with its reference SQL run on DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridmart.sources.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement on DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for column in columns_floats_last:
        actual_col, expected_col = actual[column.name], expected[column.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(column.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            not mismatches.size
        ), f"{column.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _columns(table: pa.Table) -> list[str]:
    return [f"{column.name} {column.type}" for column in table.schema]
