"""Register the warehouse models in the session's existing catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.domain import Dataset
from gridmart.operators.conform import VIEW_NAMES, staging_view_sql
from gridmart.operators.frames import union_all
from gridmart.plans.warehouse import Warehouse
from gridmart.sources import schemas

_LAYERS = {"stg": "staging", "dim": "core", "fct": "core", "mart": "marts"}


def register(
    warehouse: Warehouse, raw_locations: Mapping[Dataset, str | None], schema: str
) -> None:
    """Register the staging models as views and all other models as external tables. Call after every build.

    ``raw_locations`` holds a Parquet path or glob pattern for each raw table, or None if the table is empty. An
    existing managed table with the same name raises an error, because dropping it would delete its data files.
    """
    spark = warehouse.spark
    schema = _quote_identifier(schema)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_literal(f'{warehouse.root}/catalog')}"
    )
    for dataset, location in raw_locations.items():
        source = (
            f"parquet.{_quote_identifier(location)}"
            if location
            else _empty_relation_sql(schemas.RAW[dataset])
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{VIEW_NAMES[dataset]} AS {staging_view_sql(source, dataset)}"
        )

    for model, columns_ddl in schemas.MODELS.items():
        table_name = f"{schema}.{model}"
        table = warehouse.table(model)
        if (
            spark.catalog.tableExists(table_name)
            and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise FileExistsError(f"{table_name} exists and is not an external table")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_quote_literal(table.path)}"
        )
        if table.partition_by:
            spark.catalog.recoverPartitions(table_name)


def describe_models(spark: SparkSession, schema: str) -> DataFrame:
    """Query each registered model and return its layer, kind, columns, row count, grid count and date range."""

    def summarize_model(model: str) -> DataFrame:
        table_name = f"{_quote_identifier(schema)}.{model}"
        df = spark.table(table_name)
        date_col = F.coalesce(
            *({"period_date", "full_date"} & set(df.columns)), F.lit(None).cast("date")
        )
        grid_count = (
            F.count_distinct("grid_id")
            if "grid_id" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(model).alias("model"),
            F.lit(_LAYERS[model.split("_")[0]]).alias("layer"),
            F.lit(
                "view"
                if spark.catalog.getTable(table_name).tableType == "VIEW"
                else "table"
            ).alias("kind"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.count("*").alias("row_count"),
            grid_count.alias("grid_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return union_all(map(summarize_model, [*VIEW_NAMES.values(), *schemas.MODELS]))


def _empty_relation_sql(columns_ddl: str) -> str:
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(columns_ddl)
    )
    return f"(SELECT {', '.join(null_columns)} LIMIT 0)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
