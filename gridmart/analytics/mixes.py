"""Reports on the generation mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.domain import FOSSIL_FUELS, RENEWABLE_FUELS
from gridmart.functions.numbers import clamp, is_valid_intensity, nan_to_null, tenths
from gridmart.operators.frames import union_all
from gridmart.operators.readings import (
    NAMED_FUELS,
    NATIONAL_READING_KEY,
    READING_KEY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    sum_non_null,
)

# The `pivot_period_mixes` columns that are summed for each category's share.
CATEGORY_SHARES = {
    "renewable_pct": [f"{fuel}_pct" for fuel in RENEWABLE_FUELS],
    "fossil_pct": [f"{fuel}_pct" for fuel in FOSSIL_FUELS],
    "other_pct": ["other_pct"],
}

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_category_shares(mixes: DataFrame) -> DataFrame:
    """Compute the mean share of each fuel category per series and day. Shares are not normalized to 100."""
    share_aggs = [
        F.avg(sum_non_null(map(F.col, cols))).alias(name)
        for name, cols in CATEGORY_SHARES.items()
    ]
    return mixes.groupBy(*SERIES_DAY_KEY).agg(
        F.count("*").alias("periods_count"), *share_aggs
    )


def join_readings_with_mix(readings: DataFrame, mixes: DataFrame) -> DataFrame:
    """Left join readings to the mix for the same period. Unmatched readings get null shares and a fuel count of 0."""
    return readings.join(mixes, list(READING_KEY), "left").select(
        *SERIES_KEY,
        "period_from",
        "forecast_intensity",
        "actual_intensity",
        *(f"{fuel}_pct" for fuel in NAMED_FUELS),
        "other_pct",
        F.coalesce("fuel_count", F.lit(0)).cast("int").alias("fuel_count"),
    )


def aggregate_intensity_by_renewable_share(
    readings: DataFrame, mixes: DataFrame
) -> DataFrame:
    """Aggregate valid national actuals by grid and 10-percentage-point band of renewable share.

    Shares are summed as integer tenths, so a value on a band boundary is always assigned to the same band.
    """
    actual = F.col("actual_intensity")
    renewable_tenths = sum_non_null(map(tenths, CATEGORY_SHARES["renewable_pct"]))
    shares = mixes.select(*NATIONAL_READING_KEY, renewable_tenths.alias("tenths"))
    band = F.floor(clamp("tenths", 0, 900) / 100) * 10
    return (
        readings.filter(is_valid_intensity(actual))
        .join(shares, list(NATIONAL_READING_KEY))
        .groupBy("grid_id", band.cast("int").alias("band_from"))
        .agg(
            F.count("*").alias("periods_count"),
            (F.avg("tenths") / 10).alias("avg_renewable_pct"),
            F.avg(actual).alias("avg_actual"),
            F.min(actual).alias("min_actual"),
            F.max(actual).alias("max_actual"),
        )
    )


def compute_share_quantiles(*fuel_dfs: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each fuel's share per grid. Only bounded-size sketches are shuffled."""
    shares = union_all(
        df.select(
            "grid_id",
            "fuel_type",
            nan_to_null("fuel_percentage").cast("double").alias("share"),
        )
        for df in fuel_dfs
    )
    quantiles = F.percentile_approx(
        "share", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        shares.filter(F.col("share").isNotNull())
        .groupBy("grid_id", "fuel_type")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
