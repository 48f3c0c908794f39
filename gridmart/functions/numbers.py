"""Exact rounding, two-stage mean aggregation and invalid value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.domain import MAX_INTENSITY, MIN_INTENSITY
from gridmart.functions import ColumnOrName, as_column


def divide_half_up(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers, rounding to the nearest integer with ties away from zero. A zero divisor gives null.

    Integer arithmetic avoids misrounding ties: in floating point, 23 / 160 * 100 is less than 14.375.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return F.call_function(
        "div", dividend * 2 + rounding_offset, F.when(divisor != 0, divisor * 2)
    )


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, decimals: int
) -> Column:
    """Return the ratio of two integers as a double, rounded exactly to ``decimals`` places."""
    scale = 10**decimals
    return divide_half_up(as_column(dividend) * scale, divisor) / scale


def tenths(percentage: ColumnOrName) -> Column:
    """Convert a float32 percentage to whole tenths (ties away from zero), so sums are exact in any order."""
    scaled = as_column(percentage).cast("double") * 10
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return F.when(is_tie, scaled + F.signum(scaled) * 0.5).otherwise(F.rint(scaled))


def partial_mean_aggs(*cols: str) -> list[Column]:
    """Build sum and count aggregates per column, for `merge_partial_means` to combine across groups."""
    return [
        agg
        for col in cols
        for agg in (F.sum(col).alias(f"{col}_sum"), F.count(col).alias(f"{col}_count"))
    ]


def merge_partial_means(col: str) -> Column:
    """Compute the overall mean from `partial_mean_aggs` output, or null if there are no values."""
    return F.try_divide(F.sum(f"{col}_sum"), F.sum(f"{col}_count"))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), as_column(value))


def is_valid_intensity(intensity: ColumnOrName) -> Column:
    """Check whether an intensity is within the valid range for a grid. Null input gives null."""
    return as_column(intensity).between(MIN_INTENSITY, MAX_INTENSITY)


def valid_intensity_or_null(intensity: ColumnOrName) -> Column:
    """Replace out-of-range intensities with null."""
    return F.when(is_valid_intensity(intensity), as_column(intensity))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))
