"""Surrogate keys built by hashing the natural key, so any task can compute them without a lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions import ColumnOrName, as_column

# Placeholder for null key columns, matching the dbt convention.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

INTENSITY_GRAIN = ("grid_id", "period_from", "region_id")
GENERATION_GRAIN = (*INTENSITY_GRAIN, "fuel_type")


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Build a warehouse key: the MD5 of the columns cast to strings and joined with ``-``."""
    string_cols = [
        F.coalesce(as_column(col).cast("string"), F.lit(NULL_PLACEHOLDER))
        for col in cols
    ]
    return F.md5(F.concat_ws("-", *string_cols))


def lake_key(*cols: ColumnOrName) -> Column:
    """Build a data lake key: the SHA-256 of the columns cast to strings and joined with ``||``, skipping nulls."""
    return F.sha2(
        F.concat_ws("||", *(as_column(col).cast("string") for col in cols)), 256
    )


def date_key(day: ColumnOrName) -> Column:
    """Build the date dimension key by hashing the date's midnight timestamp."""
    return surrogate_key(as_column(day).cast("timestamp_ntz"))


def region_key() -> Column:
    """Build the region dimension key. Region IDs are only unique within a grid."""
    return surrogate_key("grid_id", "region_id")


def fuel_key() -> Column:
    """Build the fuel dimension key."""
    return surrogate_key("fuel_type")


def intensity_key() -> Column:
    """Build the intensity fact table key."""
    return surrogate_key(*INTENSITY_GRAIN)


def generation_key() -> Column:
    """Build the generation fact table key."""
    return surrogate_key(*GENERATION_GRAIN)


def grid_bucket(num_buckets: Column) -> Column:
    """Return the zero-based hash bucket that stores a grid's rows."""
    return F.pmod(F.xxhash64(F.col("grid_id").cast("bigint")), num_buckets).cast("int")
