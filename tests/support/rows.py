"""Builders for small test rows, records and tables. All values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.domain import DATASETS, Dataset
from gridmart.sources.schemas import INPUT_TABLES

DAY = date(2026, 3, 30)
NEXT_DAY = date(2026, 3, 31)

# IDs increase in row creation order.
_ids = count(1)


def slot_timestamp(slot: float, day: date = DAY) -> str:
    """Return the timestamp string for ``slot`` half hours after midnight on ``day``."""
    timestamp = datetime(day.year, day.month, day.day) + timedelta(minutes=30 * slot)
    return f"{timestamp.isoformat(timespec='minutes')}Z"


def national(time, forecast=100, actual=100, **overrides):
    return (
        _base_raw_row(time)
        | {"forecast": forecast, "actual": actual, "intensity_index": "low"}
        | overrides
    )


def generation(time, fuel="wind", perc=100.0, **overrides):
    return _base_raw_row(time) | {"fuel": fuel, "perc": perc} | overrides


def regional(time, fuel="wind", perc=100.0, **overrides):
    region_fields = {
        "regionid": 1,
        "dnoregion": "Hill Lines",
        "shortname": "Hills",
        "forecast": 50,
        "intensity_index": "low",
    }
    return generation(time, fuel, perc) | region_fields | overrides


def staged(time, file_date=DAY, **overrides):
    """Build a row compatible with every staged table schema."""
    file_fields = {
        "grid_id": 1,
        "file_date": file_date,
        "from_text": time,
        "to_text": time,
    }
    intensity_fields = {
        "intensity_forecast": 200,
        "intensity_actual": 210,
        "intensity_index": "high",
    }
    region_fields = {"regionid": 1, "dnoregion": "Hill Lines", "shortname": "Hills"}
    return (
        file_fields
        | intensity_fields
        | region_fields
        | {"fuel": "gas", "perc": 60.0, "percentage": 60.0}
        | overrides
    )


def intensity_record(time=slot_timestamp(0), **intensity_overrides):
    return {
        "from": time,
        "to": time,
        "intensity": {"forecast": 120, "actual": 118, "index": "low"}
        | intensity_overrides,
    }


def generation_mix_record(time=slot_timestamp(0), **shares):
    return {
        "from": time,
        "to": time,
        "generationmix": [
            {"fuel": fuel, "perc": perc} for fuel, perc in shares.items()
        ],
    }


def region(number=1, **overrides):
    region_fields = {
        "regionid": number,
        "dnoregion": "Hill Lines",
        "shortname": "Hills",
    }
    mix = [{"fuel": "wind", "perc": 70.5}, {"fuel": "gas", "perc": 29.5}]
    return (
        region_fields
        | {"intensity": {"forecast": 40, "index": "very low"}, "generationmix": mix}
        | overrides
    )


def regional_record(*regions, time=slot_timestamp(0)):
    return {"from": time, "to": time, "regions": list(regions)}


def landed_file_row(dataset: Dataset, body, file_date=DAY, **overrides):
    """Build a ``landed_files`` row, serialising a non-string body as JSON."""
    body_text = body if isinstance(body, str) else json.dumps(body)
    file_fields = {
        "file_id": next(_ids),
        "grid_id": 1,
        "dataset": dataset.name,
        "file_date": file_date,
    }
    return (
        file_fields
        | {"fetched_at": datetime(2026, 4, 1, 2), "body": body_text}
        | overrides
    )


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    )


def create_dataframe(table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return SparkSession.active().createDataFrame(create_arrow_table(table_name, rows))


def raw_tables(*tables: list[dict]) -> dict[Dataset, DataFrame]:
    """Create the three raw tables in ``DATASETS`` order. Omitted tables are empty."""
    return {
        dataset: create_dataframe(dataset.raw_table, rows)
        for dataset, rows in zip(DATASETS, [*tables, [], [], []])
    }


def create_staged_tables(*tables: list[dict]) -> dict[Dataset, DataFrame]:
    """Create the three staged tables in ``DATASETS`` order. Omitted tables are empty."""
    return {
        dataset: create_dataframe(dataset.staged_table, rows)
        for dataset, rows in zip(DATASETS, [*tables, [], [], []])
    }


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``directory`` as Parquet and return its path. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (nulls last): scalars for one column, tuples for several."""
    rows = list(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def list_data_files(directory: str) -> set[Path]:
    """List the data files under a directory recursively. Spark never reuses a file name."""
    return set(Path(directory).rglob("part-*"))


def _base_raw_row(time):
    return {
        "id": next(_ids),
        "grid_id": 1,
        "from_date": time,
        "to_date": time,
        "loaded_at": datetime(2026, 4, 1, 2),
    }
