"""Strict JSON parsing and lenient type coercion using Spark's VARIANT type.

A schema-based JSON reader is unsuitable for validation: it silently converts ``5`` to ``"5"`` and ``"195"``
to null. A variant preserves the original JSON type. All coercions here return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions import ColumnOrName, as_column

_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_FRACTION = r"\.0*+[1-9]\d*+\z"


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a string into an array of variants, or return null unless it is exactly one valid JSON array.

    Spark's parser stops after the first value and ignores trailing content, as in ``[1] oops``. To detect
    this, the input is wrapped in an outer array with its own hash appended as a sentinel. The parser only
    reaches the sentinel if it has consumed the entire input.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(has_sentinel, F.try_variant_get(pair, "$[0]", "array<variant>"))

    return F.transform(F.array(wrapped), unwrap)[0]


def json_type(value: Column) -> Column:
    """Return the top-level JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        F.when(is_missing(value), "null")
        .when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(as_string(value).isNotNull(), "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Extract a JSON string. Casting via binary rejects other JSON types, which a direct cast would accept."""
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Coerce a JSON number, boolean (1 or 0) or string in plain decimal notation to a double."""
    is_coercible = F.coalesce(as_string(value).rlike(_PLAIN_DECIMAL), F.lit(True))
    return F.when(is_coercible, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Coerce like `as_number`, but accept only 32-bit integers: ``195.0`` and ``"195"``, but not ``195.5``.

    The string form is also checked, because casting to double can round away the fractional part.
    """
    integral = F.filter(F.array(as_number(value)), lambda x: x == F.rint(x))
    return F.when(
        ~value.try_cast("string").rlike(_FRACTION), F.get(integral, 0).try_cast("int")
    )
