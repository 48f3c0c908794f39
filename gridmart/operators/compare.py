"""Compares two versions of a table, such as the warehouse's and the lake's daily intensity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 0.000001

# Metrics that must match in both versions of the intensity mart, mapped to their names in reports.
# Keys and completeness are known to differ and are excluded.
_INTENSITY_METRICS = {
    "periods_count": "periods_count",
    "avg_forecast_intensity": "avg_forecast",
    "avg_actual_intensity": "avg_actual",
    "min_actual_intensity": "min_actual",
    "max_actual_intensity": "max_actual",
}

# Staged shares are doubles and raw shares are floats, so full mart comparisons use a looser tolerance.
MART_TOLERANCE = 0.00001
# The count column and value column to report for each mart.
_REPORTED_COLUMNS = {
    "mart_daily_intensity": ("periods_count", "avg_forecast_intensity"),
    "mart_daily_generation_mix": ("periods_count", "avg_percentage"),
    "mart_forecast_accuracy": ("periods_with_actual", "avg_error"),
}


def compare_tables(
    versions: Mapping[str, DataFrame],
    keys: Sequence[str],
    figures: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Full outer join two named versions on ``keys``, returning the metrics in ``figures`` as ``<version>_<metric>``.

    ``status`` is ``only_<version>``, ``differs`` or ``equal``, and ``differing_metrics`` lists the metrics
    that differ by more than the tolerance. Strings must match exactly, and comparisons are null-safe.
    """
    left, right = versions
    prefixed_dfs = [
        df.select(
            *keys,
            F.lit(True).alias(f"in_{version}"),
            *(F.col(name).alias(f"{version}_{name}") for name in figures),
        )
        for version, df in versions.items()
    ]

    def metric_differs(name: str) -> Column:
        left_value = F.col(f"{left}_{name}")
        right_value = F.col(f"{right}_{name}")
        if dict(versions[left].dtypes)[name] == "string":
            return ~left_value.eqNullSafe(right_value)
        return ~left_value.eqNullSafe(right_value) & ~(
            F.abs(F.try_subtract(left_value, right_value)) <= tolerance
        ).eqNullSafe(True)

    in_left = F.col(f"in_{left}").isNotNull()
    in_right = F.col(f"in_{right}").isNotNull()
    differing_metrics = F.concat_ws(
        ",",
        *(F.when(in_left & in_right & metric_differs(name), name) for name in figures),
    )
    status = (
        F.when(~in_right, f"only_{left}")
        .when(~in_left, f"only_{right}")
        .when(differing_metrics != "", "differs")
        .otherwise("equal")
    )
    metric_columns = [f"{version}_{name}" for name in figures for version in versions]
    joined_df = prefixed_dfs[0].join(prefixed_dfs[1], list(keys), "full")
    return joined_df.select(
        *keys,
        status.alias("status"),
        differing_metrics.alias("differing_metrics"),
        *metric_columns,
    )


def compare_marts(
    mart_name: str, warehouse_df: DataFrame, lake_df: DataFrame
) -> DataFrame:
    """Compare two versions of a mart row by row, over each grid's overlapping date range.

    All columns except the hashed surrogate keys are compared.
    """
    versions = {"lake": lake_df, "warehouse": warehouse_df}
    keys = [
        key
        for key in ("grid_id", "period_date", "region_id", "fuel_type")
        if key in lake_df.columns
    ]
    metrics = [
        column
        for column in lake_df.columns
        if column not in keys and not column.endswith("_key")
    ]
    comparison_df = compare_tables(versions, keys, metrics, MART_TOLERANCE)

    version_dates = [
        F.when(F.col("status") != f"only_{other_version}", F.col("period_date"))
        for other_version in versions
    ]
    overlap_start = F.greatest(*map(F.min, version_dates))
    overlap_end = F.least(*map(F.max, version_dates))
    has_both_versions = F.least(*map(F.count, version_dates)) > 0
    date_ranges_df = comparison_df.groupBy("grid_id").agg(
        F.when(has_both_versions, overlap_start).alias("first"),
        overlap_end.alias("last"),
    )
    reported_columns = zip(("periods", "value"), _REPORTED_COLUMNS[mart_name])
    return (
        comparison_df.join(date_ranges_df, "grid_id")
        .filter("period_date BETWEEN first AND last")
        .select(
            F.lit(mart_name).alias("mart"),
            *keys[:3],
            (F.col("fuel_type") if "fuel_type" in keys else F.lit("")).alias(
                "fuel_type"
            ),
            "status",
            *(
                F.col(f"{version}_{metric}").alias(f"{version}_{label}")
                for label, metric in reported_columns
                for version in versions
            ),
        )
    )


def compare_intensity_marts(warehouse_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Run `compare_tables` on the national rows of the two daily intensity marts, by grid and day."""
    versions = {"warehouse": warehouse_df, "lake": lake_df}
    return compare_tables(
        {
            version: mart_df.withColumnsRenamed(_INTENSITY_METRICS)
            for version, mart_df in versions.items()
        },
        keys=("grid_id", "period_date"),
        figures=list(_INTENSITY_METRICS.values()),
    )


def check_equivalence_by_grid(comparison_df: DataFrame) -> DataFrame:
    """Report whether warehouse and lake match over each grid's overlapping date range, omitting grids without one."""
    status = F.col("status")
    day = F.col("period_date")
    grid_window = Window.partitionBy("grid_id")
    version_dates = [
        F.when(status != excluded_status, day)
        for excluded_status in ("only_lake", "only_warehouse")
    ]
    overlap_df = comparison_df.withColumns(
        {
            "window_from": F.greatest(
                *(F.min(dates).over(grid_window) for dates in version_dates)
            ),
            "window_to": F.least(
                *(F.max(dates).over(grid_window) for dates in version_dates)
            ),
            "has_both": F.least(
                *(F.count(dates).over(grid_window) for dates in version_dates)
            )
            > 0,
        }
    ).filter(F.col("has_both") & day.between(F.col("window_from"), F.col("window_to")))
    return overlap_df.groupBy("grid_id", "window_from", "window_to").agg(
        F.count_if(status == "equal").alias("equal_days"),
        F.count_if(status == "differs").alias("differing_days"),
        F.count_if(status == "only_warehouse").alias("only_warehouse"),
        F.count_if(status == "only_lake").alias("only_lake"),
        F.bool_and(status == "equal").alias("is_equivalent"),
    )
