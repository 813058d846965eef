"""Exact conversions of raw text fields to typed columns, without rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional minus sign, digits, and optionally a point with one to nine digits.
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,9})?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_from_text(col: Column, precision: int = 38, scale: int = 9) -> tuple[Column, Column]:
    """Parse decimal text exactly.

    Returns ``(value, ok)``: NULL or blank text gives ``(NULL, true)``; text that is not a plain
    decimal with at most ``scale`` fraction digits, or that does not fit the type, gives
    ``(NULL, false)``.
    """
    t = strip_space(col)
    shaped = t.rlike(DECIMAL_TEXT_PATTERN.replace("{1,9}", "{1,%d}" % scale))
    value = F.when(shaped, t.try_cast(T.DecimalType(precision, scale)))
    blank = col.isNull() | (t == "")
    ok = blank | value.isNotNull()
    return F.when(blank, F.lit(None).cast(T.DecimalType(precision, scale))).otherwise(value), ok


def boolean_from_text(col: Column) -> tuple[Column, Column]:
    """Parse 'true' / 'false' ignoring case and surrounding white space.

    Returns ``(value, ok)``; NULL stays NULL and is ok; any other text fails.
    """
    t = F.lower(strip_space(col))
    value = F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
    ok = col.isNull() | value.isNotNull()
    return value, ok
