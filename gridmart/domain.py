"""Domain types and constants shared by all jobs: datasets, date ranges, labels and thresholds."""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dataset:
    """A source feed and the names of its staged and raw tables."""

    name: str
    staged_table: str
    raw_table: str


INTENSITY = Dataset("national_intensity", "staged_intensity", "raw_national_intensity")
GENERATION = Dataset("national_generation_mix", "staged_generation", "raw_generation")
REGIONAL = Dataset(
    "regional_intensity_generation_mix", "staged_regional", "raw_regional"
)
DATASETS = (INTENSITY, GENERATION, REGIONAL)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @staticmethod
    def before(day: date) -> DateRange:
        """Return the range of all dates before ``day``."""
        return DateRange(last=day - timedelta(days=1))

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def __str__(self) -> str:
        return f"{self.first or 'the first day'} to {self.last or 'the last day'}"

    def covers(self, column: str) -> Column:
        """Build a range predicate on a date column that can be pushed down to the file scan."""
        start_filter = (
            F.lit(True) if self.first is None else F.col(column) >= self.first
        )
        return (
            start_filter
            if self.last is None
            else start_filter & (F.col(column) <= self.last)
        )

    def covers_text(self, column: str) -> Column:
        """Like `covers`, for a column of timestamp strings. Relies on well-formed values sorting chronologically."""
        start_filter = F.col(column) >= str(self.first or "")
        return (
            start_filter
            if self.last is None
            else start_filter & (F.col(column) <= f"{self.last}T23:59Z")
        )

    def days(self) -> list[date]:
        """List the dates of a bounded range in order. The list is empty if ``first`` is after ``last``."""
        if self.first is None or self.last is None:
            raise ValueError(f"Cannot list the days from {self}")
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def lacking(self, present: Set[date], seen: Set[date] = frozenset()) -> str:
        """Format the dates missing from ``present``, if any. Unbounded ends are inferred from ``present`` and ``seen``."""
        first = self.first or min(present | seen, default=None)
        last = self.last or max(present | seen, default=None)
        if first is None or last is None:
            return str(self)
        return ", ".join(
            str(day) for day in DateRange(first, last).days() if day not in present
        )


ALL_DAYS = DateRange()

# The range of the date dimension. Facts outside it get no date key.
CALENDAR = DateRange(date(2022, 1, 1), date(2026, 12, 31))

# The default backfill date range and the backfill window size.
DEFAULT_BACKFILL = DateRange(date(2025, 10, 1), date(2026, 3, 31))
BACKFILL_WINDOW_DAYS = 14

# The start date of the nightly schedule. Each run processes the day before its run date.
FIRST_RUN_DATE = date(2026, 4, 1)

PERIOD_MINUTES = 30
PERIODS_PER_DAY = 48
MINUTES_PER_DAY = PERIOD_MINUTES * PERIODS_PER_DAY

# The sentinel region that represents an entire grid.
NATIONAL_REGION_ID = 0
NATIONAL_REGION_NAME = "National Grid"

# The source's intensity labels, from lowest to highest.
INDEX_LABELS = ("very low", "low", "moderate", "high", "very high")

# Fuel types by category. Any fuel that is not listed as renewable or fossil counts as "other".
FUEL_CATEGORIES = ("renewable", "fossil", "other")
RENEWABLE_FUELS = ("wind", "solar", "hydro", "biomass")
FOSSIL_FUELS = ("gas", "coal")
COMMON_OTHER_FUELS = ("nuclear", "imports", "other")

# The valid intensity range in grams of CO2 per kWh, inclusive.
MIN_INTENSITY = 0
MAX_INTENSITY = 1000

# The maximum absolute forecast errors classified as "accurate" and "close"; anything larger is "off".
ACCURATE_ERROR = 10
CLOSE_ERROR = 30


def get_target_date(run_date: date) -> date:
    """Return the date that a nightly run processes: the last complete day before ``run_date``."""
    return run_date - timedelta(days=1)
