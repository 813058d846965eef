"""Exact value comparison: NULL equals NULL, NaN equals NaN, strings and binaries byte for byte."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(a: Column, b: Column) -> Column:
    """Null-safe exact equality (Spark's ``<=>`` already treats NaN as equal to NaN)."""
    return a.eqNullSafe(b)


def differing_columns(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Array of the names whose two values differ, in the given order."""
    flags = [F.when(~same(a, b), F.lit(name)) for name, a, b in pairs]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
