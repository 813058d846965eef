"""Type families of mutation values.

A batch value travels unchanged when its Spark type is a member of the destination column's family.
Narrower Spark types (int, float, any decimal, TIMESTAMP_NTZ) join the family of the wider type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Family names; they are also the type names used in abort messages.
BOOL, INT64, NUMERIC, FLOAT64, STRING, BYTES, TIMESTAMP, DATE = (
    "BOOL", "INT64", "NUMERIC", "FLOAT64", "STRING", "BYTES", "TIMESTAMP", "DATE",
)
ARRAY, STRUCT = "ARRAY", "STRUCT"

SCALAR_FAMILIES = {BOOL, INT64, NUMERIC, FLOAT64, STRING, BYTES, TIMESTAMP, DATE}


def family(dt: T.DataType) -> str:
    """Family of a Spark type; types outside the mutation model get their own upper-case name."""
    if isinstance(dt, T.BooleanType):
        return BOOL
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INT64
    if isinstance(dt, T.DecimalType):
        return NUMERIC
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return FLOAT64
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        return STRING
    if isinstance(dt, T.BinaryType):
        return BYTES
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    if isinstance(dt, T.DateType):
        return DATE
    if isinstance(dt, T.ArrayType):
        return ARRAY
    if isinstance(dt, T.StructType):
        return STRUCT
    if isinstance(dt, T.NullType):
        return "NULL"
    if isinstance(dt, T.MapType):
        return "MAP"
    return type(dt).__name__.removesuffix("Type").upper()


def is_scalar(dt: T.DataType) -> bool:
    return family(dt) in SCALAR_FAMILIES or isinstance(dt, T.NullType)


def fits(source: T.DataType, dest: T.DataType) -> bool:
    """Whether a value of ``source`` type can be written to a column of ``dest`` type."""
    if isinstance(source, T.NullType):
        return True
    if isinstance(source, T.ArrayType) and isinstance(dest, T.ArrayType):
        return fits(source.elementType, dest.elementType)
    return family(source) == family(dest) and family(source) in SCALAR_FAMILIES
