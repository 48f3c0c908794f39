"""Detect schema drift by profiling every JSON path and type in the landed records, declared or not."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from gridmart.domain import DATASETS
from gridmart.functions.json_values import json_type
from gridmart.operators.frames import union_all
from gridmart.operators.validation import build_record_schema
from gridmart.sources.scratch import Scratch

_FILE_COLUMNS = ("file_id", "dataset", "file_date")

# The declared schemas nest five levels below the record, so only unusually deep files need a second pass.
_LEVELS_PER_PASS = 6

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = (
    rf'("{_STRING_TAIL_PATTERN}:)|("){_STRING_TAIL_PATTERN}|[-\d][-+.\dEe]*+'
)


def profile_json_paths(day_files: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the value count, file count and first and last date seen per dataset, path and JSON type.

    Most records in a file differ only in their values, so one record per structure is flattened level by level
    and weighted by its count. Nodes too deep for one pass carry over to the next, with no depth limit.
    """
    root = F.array(_make_json_node(F.lit("$"), F.col("record")))
    nodes = _deduplicate_by_structure(day_files).select(
        *_FILE_COLUMNS, "copies", F.inline(root)
    )
    pass_results = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_containers(nodes)
        per_file = nodes.groupBy(
            *_FILE_COLUMNS, "path", "json_type", F.to_json("unopened").alias("unopened")
        )
        node_counts = scratch.keep(per_file.agg(F.sum("copies").alias("copies")))
        pass_results.append(node_counts.filter(F.col("unopened").isNull()))
        pending_nodes = node_counts.filter(F.col("unopened").isNotNull())
        if pending_nodes.isEmpty():
            break
        nodes = pending_nodes.withColumn("unopened", F.parse_json("unopened"))

    path_stats = (
        union_all(pass_results)
        .groupBy("dataset", "path", "json_type")
        .agg(
            F.sum("copies").alias("value_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    return path_stats.withColumn("is_declared", _is_declared())


def _deduplicate_by_structure(day_files: DataFrame) -> DataFrame:
    """Keep one record and a count per file and structure: the JSON with string and number values masked by type."""
    records = day_files.select(*_FILE_COLUMNS, F.inline("records")).withColumn(
        "text", F.to_json("record")
    )
    structure_hash = F.sha2(F.regexp_replace("text", _JSON_TOKEN_PATTERN, "$1$2#"), 256)
    # A number that overflows a double is serialised as a string, so such records must not be grouped with others.
    overflow_key = F.when(F.col("text").contains('Infinity"'), F.col("record_pos"))
    grouped = records.groupBy(*_FILE_COLUMNS, structure_hash, overflow_key)
    return grouped.agg(F.first("record").alias("record"), F.count("*").alias("copies"))


def _make_json_node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), json_type(value).alias("json_type"), value.alias("unopened")
    )


def _expand_containers(nodes: DataFrame) -> DataFrame:
    """Flatten one level: emit each node, marked as expanded, followed by its object fields or array elements."""
    path = F.col("path")
    node_type = F.col("json_type")
    unexpanded = F.col("unopened")
    parent = F.array(
        F.struct(path, node_type, F.lit(None).cast("variant").alias("unopened"))
    )
    fields = F.transform(
        F.map_entries(unexpanded.cast("map<string, variant>")),
        lambda field: _make_json_node(
            F.concat(path, F.lit("."), field["key"]), field["value"]
        ),
    )
    elements = F.transform(
        unexpanded.cast("array<variant>"),
        lambda item: _make_json_node(F.concat(path, F.lit("[]")), item),
    )
    with_children = (
        F.when(unexpanded.isNull() | ~node_type.isin("object", "array"), parent)
        .when(node_type == "object", F.concat(parent, fields))
        .otherwise(F.concat(parent, elements))
    )
    return nodes.select(*_FILE_COLUMNS, "copies", F.inline(with_children))


def _is_declared() -> Column:
    declared = F.lit(False)
    for dataset in DATASETS:
        paths = list(
            _iter_schema_paths(DataType.fromDDL(build_record_schema(dataset)), "$")
        )
        declared |= (F.col("dataset") == dataset.name) & F.col("path").isin(paths)
    return declared


def _iter_schema_paths(schema: DataType, path: str) -> Iterator[str]:
    yield path
    if isinstance(schema, ArrayType):
        yield from _iter_schema_paths(schema.elementType, f"{path}[]")
    elif isinstance(schema, StructType):
        for field in schema:
            yield from _iter_schema_paths(field.dataType, f"{path}.{field.name}")
