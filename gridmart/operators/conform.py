"""Conforms raw rows to the warehouse schema: renames columns, normalises fuel names and parses timestamps.

Timestamp parsing is a separate step because it is the most expensive. Each timestamp has only one valid string
form, so an operator may group by ``from_text`` first and then parse once per group instead of once per fuel row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import GENERATION, INTENSITY, NATIONAL_REGION_ID, REGIONAL, Dataset
from gridmart.functions.fuels import fuel_type
from gridmart.functions.periods import parse_period, parse_period_sql
from gridmart.operators.frames import evaluate_once, union_all

VIEW_NAMES = {
    INTENSITY: "stg_national_intensity",
    GENERATION: "stg_generation",
    REGIONAL: "stg_regional",
}

# Dataset-specific columns, mapped to their raw source columns.
_FUEL_SHARE_COLUMNS = {"fuel_type": "fuel", "fuel_percentage": "perc"}
_MEASURES = {
    INTENSITY: {
        "forecast_intensity": "forecast",
        "actual_intensity": "actual",
        "intensity_index": "intensity_index",
    },
    GENERATION: _FUEL_SHARE_COLUMNS,
    REGIONAL: {
        "region_id": "regionid",
        "dno_region": "dnoregion",
        "region_shortname": "shortname",
        "forecast_intensity": "forecast",
        "intensity_index": "intensity_index",
        **_FUEL_SHARE_COLUMNS,
    },
}


def conform(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename columns, normalise fuel types and assign region 0 to national rows. Timestamps remain strings."""

    def conform_column(name: str, source: str) -> Column:
        return (fuel_type(source) if name == "fuel_type" else F.col(source)).alias(name)

    measures = [
        conform_column(name, source) for name, source in _MEASURES[dataset].items()
    ]
    if dataset != REGIONAL:
        measures.append(F.lit(NATIONAL_REGION_ID).cast("bigint").alias("region_id"))
    time_columns = [
        F.col("from_date").alias("from_text"),
        F.col("to_date").alias("to_text"),
    ]
    return raw_df.select("id", "grid_id", *time_columns, *measures, "loaded_at")


def conform_all(raw_dfs: Mapping[Dataset, DataFrame]) -> dict[Dataset, DataFrame]:
    """Apply `conform` to each raw table."""
    return {dataset: conform(df, dataset) for dataset, df in raw_dfs.items()}


def staging_view(conformed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the timestamps of conformed rows. Unparseable values become null; no row is dropped."""
    return conformed_df.withColumn("period_from", parse_period("from_text")).select(
        "id",
        "grid_id",
        "period_from",
        parse_period("to_text").alias("period_to"),
        *_MEASURES[dataset],
        F.col("period_from").cast("date").alias("period_date"),
        "loaded_at",
    )


def staging_view_sql(raw_table: str, dataset: Dataset) -> str:
    """Return the SQL equivalent of `staging_view`, as a query over a raw table."""
    sources = _MEASURES[dataset] | (
        {} if dataset == INTENSITY else {"fuel_type": "lower(trim(fuel))"}
    )
    measures = ", ".join(f"{source} AS {name}" for name, source in sources.items())
    period_from = parse_period_sql("from_date")
    period_to = parse_period_sql("to_date")
    return (
        f"SELECT id, grid_id, {period_from} AS period_from, {period_to} AS period_to, {measures}, "
        f"CAST({period_from} AS DATE) AS period_date, loaded_at FROM {raw_table}"
    )


def register_staging_views(conformed_dfs: Mapping[Dataset, DataFrame]) -> None:
    """Register the staging views as temporary views under their model names."""
    for dataset, df in conformed_dfs.items():
        staging_view(df, dataset).createOrReplaceTempView(VIEW_NAMES[dataset])


def filter_valid_periods(df: DataFrame) -> DataFrame:
    """Keep rows with a parseable ``from_text``, adding ``period_from``, ``period_date`` and any ``period_to``."""
    period_from = F.col("period_from")
    derived_columns = {"period_date": period_from.cast("date")}
    if "to_text" in df.columns:
        derived_columns["period_to"] = parse_period("to_text")
    parsed_df = evaluate_once(df, period_from=parse_period("from_text"))
    return (
        parsed_df.filter(period_from.isNotNull())
        .withColumns(derived_columns)
        .drop("from_text", "to_text")
    )


def union_by_table(dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union several datasets, tagging each row with its source ``raw_table``."""
    return union_all(
        df.withColumn("raw_table", F.lit(dataset.raw_table))
        for dataset, df in dfs.items()
    )


def union_valid_periods(conformed_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Apply `union_by_table` and keep the rows with a valid period."""
    return filter_valid_periods(union_by_table(conformed_dfs))


def unreadable_rows(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the raw rows excluded from the fact tables by an unparseable ``from_date``, with a JSON payload."""
    invalid_dfs = {
        dataset: df.filter(parse_period("from_date").isNull()).select(
            "id", "grid_id", "from_date", F.to_json(F.struct("*")).alias("payload")
        )
        for dataset, df in raw_dfs.items()
    }
    return union_by_table(invalid_dfs).select(
        "raw_table", "id", "grid_id", "from_date", "payload"
    )
