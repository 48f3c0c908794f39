"""Parsing of source timestamp strings (``2026-03-31T13:30Z``) and period arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.domain import MINUTES_PER_DAY, PERIOD_MINUTES
from gridmart.functions import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_period(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mmZ``, or return null if it is invalid.

    The cast validates digits and ranges but accepts variable-width fields. Checking the length and two
    separators rejects those, and is cheaper than a regular expression.
    """
    text = as_column(text)
    matches_format = (
        (F.octet_length(text) == 17)
        & _starts_with_year(text)
        & (text.substr(11, 1) == "T")
    )
    with_seconds = F.concat(text.substr(1, 16), F.lit(":00"))
    return F.when(
        matches_format & text.endswith("Z"), with_seconds.try_cast("timestamp_ntz")
    )


def parse_period_sql(column: str) -> str:
    """Return the SQL equivalent of `parse_period`, for use in persistent views."""
    matches_format = rf"{column} RLIKE r'^\d\d\d\d-\d\d-\d\dT\d\d:\d\dZ\z'"
    return f"CASE WHEN {matches_format} THEN try_cast(left({column}, 16) || ':00' AS TIMESTAMP_NTZ) END"


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring the rest of the string. Return null if there is none."""
    text = as_column(text)
    midnight = F.concat(text.substr(1, 10), F.lit("T00")).try_cast("timestamp_ntz")
    return F.when(
        (F.octet_length(text) >= 10) & _starts_with_year(text), midnight.cast("date")
    )


def is_stray(
    from_text: ColumnOrName = "from_text", file_date: ColumnOrName = "file_date"
) -> Column:
    """Flag records whose timestamp string does not start with the date of their source file."""
    return ~as_column(from_text).startswith(as_column(file_date).cast("string"))


def to_epoch_minute(period: ColumnOrName) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, so time differences use integer arithmetic."""
    return ((as_column(period) - F.expr(_EPOCH)).cast("bigint") / 60).cast("bigint")


def from_epoch_minute(epoch_minute: ColumnOrName) -> Column:
    """Convert minutes since the Unix epoch to a timestamp. Inverse of `to_epoch_minute`."""
    return F.expr(_EPOCH) + as_column(epoch_minute) * F.expr("INTERVAL 1 MINUTE")


def minute_of_day(period: ColumnOrName) -> Column:
    """Return the number of minutes since midnight."""
    return F.pmod(to_epoch_minute(period), MINUTES_PER_DAY)


def half_hour_slot(period: ColumnOrName) -> Column:
    """Return the half-hour slot of the day, from 0 to 47."""
    return (minute_of_day(period) / PERIOD_MINUTES).cast("int")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def _starts_with_year(text: Column) -> Column:
    return (text >= "0001") & (text.substr(5, 1) == "-")
