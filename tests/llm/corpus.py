"""Small test corpora and assertion helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row key group size copies digest content salt lane words score kept node start length rank count quality "
    "n_words stratum anchor lang_pred odd.name"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions. Missing trailing values are null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text[, lang[, source]]`` rows, plus columns that clash with internal names."""
    return with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, duplicate rows and a reused ID."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c ", "en", None),
        (4, generate_text(4, 60), None, None),
        (None, generate_text(5, 60), "en", "b"),
        (None, generate_text(6, 60), "de", "b"),
        (None, None, None, None),
        (7, generate_text(7, 60), "de", "a"),
        (7, generate_text(7, 60), "de", "a"),
        (8, generate_text(8, 60), "en", "b"),
        (8, generate_text(9, 60), "en", "b"),
        (9, generate_text(4, 60), "en", "c"),
        (10, generate_text(10, 120_000), "en", "c"),
        (11, "naïve café 漢字 🙂\x00 \x1c\x85 İ K", "fr", "é"),
        (-12, "one", "en", "a"),
        (2**63 - 1, "12 34 !?", "en", "a"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_agrees_with_sql(result: DataFrame, query: str, docs: DataFrame) -> None:
    """Assert that ``result`` matches a DuckDB reference query, comparing only the columns the query returns."""
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        expected = conn.sql(query).to_arrow_table()
    assert_same_rows(result.select(*expected.column_names), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|InPandas|InArrow", get_physical_plan(df))
