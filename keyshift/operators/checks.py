"""Schema checks that abort a job before any work.

They look only at the query's schema, so an empty result is checked like any other. An aborted
job writes no table, report or failure log.
"""

from __future__ import annotations

from pyspark.sql import types as T

from keyshift.functions.types import ARRAY, SCALAR_FAMILIES, family
from keyshift.spec import JSON_METADATA_KEY, WriteMode


class SchemaCheckError(ValueError):
    """The query's schema cannot be turned into mutations; the job aborts."""


def _is_json(field: T.StructField) -> bool:
    return bool(field.metadata.get(JSON_METADATA_KEY))


def column_fault(schema: T.StructType, mode: WriteMode, unnamed: set[int] | None = None) -> str | None:
    """The message for the first column that a job cannot carry, or None.

    Write modes: a column without a name, a type outside the mutation model, or an array of such
    a type. DELETE: each column is a key part, so it must be a scalar that is not JSON; names play
    no part.
    """
    unnamed = unnamed or set()
    for i, f in enumerate(schema.fields):
        fam = family(f.dataType)
        if mode is WriteMode.DELETE:
            if fam not in SCALAR_FAMILIES and not isinstance(f.dataType, T.NullType):
                return f"Unsupported key column type in position: {i}: {fam}"
            if _is_json(f):
                return f"Unsupported key column type in position: {i}: JSON"
            continue
        if i in unnamed or f.name == "":
            return f"Anonymous column at position: {i}"
        if fam == ARRAY:
            elem = family(f.dataType.elementType)
            if elem not in SCALAR_FAMILIES and not isinstance(
                    f.dataType.elementType, T.NullType):
                return f"Unsupported array column value type in position: {i}: {elem}"
        elif fam not in SCALAR_FAMILIES and not isinstance(f.dataType, T.NullType):
            return f"Unsupported column type in position: {i}: {fam}"
    return None


def check_batch_schema(schema: T.StructType, mode: WriteMode, unnamed: set[int] | None = None) -> None:
    """Raise :class:`SchemaCheckError` for the first faulty column, or for a name used twice in a
    write mode (names bind columns there, so a repeat is ambiguous)."""
    mode = WriteMode.parse(mode)
    fault = column_fault(schema, mode, unnamed)
    if fault:
        raise SchemaCheckError(fault)
    if mode is not WriteMode.DELETE:
        seen: dict[str, int] = {}
        for i, f in enumerate(schema.fields):
            low = f.name.lower()
            if low in seen:
                raise SchemaCheckError(
                    f"Repeated column name: {f.name} at positions {seen[low]} and {i}")
            seen[low] = i
