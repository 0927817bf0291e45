"""Strict checks for numbers written as text.

Raw files are validated with regular expressions before any cast, so a bad field sends its line
to a quarantine instead of failing the job or turning silently into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional dot and digits. No exponent, no comma.
# \z anchors at the very end, so a trailing line break does not pass as it would with $.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A base-10 integer: optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_decimal(field: Column) -> Column:
    """True when ``field`` is a decimal number (no surrounding spaces allowed)."""
    return F.coalesce(field.rlike(DECIMAL_PATTERN), F.lit(False))


def is_int32(field: Column) -> Column:
    """True when ``field`` is a base-10 integer that fits in 32 bits."""
    as_long = field.try_cast("decimal(38,0)")
    return F.coalesce(
        field.rlike(INTEGER_PATTERN) & as_long.between(INT32_MIN, INT32_MAX), F.lit(False)
    )


def field_at(fields: Column, index: int) -> Column:
    """0-based element of a split array, NULL when the array is too short."""
    return F.get(fields, F.lit(index))


def split_keep_empty(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field (also the trailing ones)."""
    return F.split(text, _regex_literal(sep), -1)


def drop_trailing_empty(fields: Column) -> Column:
    """Remove empty strings at the end of an array only."""
    # Index of the last non-empty field, found from the right; 0 when all are empty.
    last = F.aggregate(
        F.transform(fields, lambda f, i: F.when(f != F.lit(""), i + 1).otherwise(F.lit(0))),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.slice(fields, 1, last)


def _regex_literal(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
