"""Fuel names and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.domain import FOSSIL_FUELS, RENEWABLE_FUELS
from gridmart.functions import ColumnOrName, as_column


def fuel_type(fuel: ColumnOrName) -> Column:
    """Normalize a fuel name by lowercasing it and trimming spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(fuel))


def fuel_category(normalized_fuel: ColumnOrName) -> Column:
    """Classify a normalized fuel name as ``renewable``, ``fossil`` or ``other``."""
    fuel = as_column(normalized_fuel)
    return (
        F.when(fuel.isin(*RENEWABLE_FUELS), "renewable")
        .when(fuel.isin(*FOSSIL_FUELS), "fossil")
        .otherwise("other")
    )
