"""Text rendering of mutations, one line per mutation.

Format: ``op(table{col=value,...})`` for writes and ``delete(table{[k1,k2]})`` for deletes, with
columns in query order and no spaces added. Values: NULL as ``NULL``; strings unquoted with
backslash, line feed and carriage return escaped as ``\\\\``, ``\\n`` and ``\\r``; integers in
decimal; decimals in plain notation at their scale; timestamps in RFC 3339 UTC ending in ``Z``
with the fraction omitted when zero, else 3 or 6 digits; dates as ``yyyy-MM-dd``; binaries as
base64; arrays as ``[a,b,NULL]``. Nothing is ever truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _escape(s: Column) -> Column:
    s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit("\n"), F.lit("\\n"))
    return F.replace(s, F.lit("\r"), F.lit("\\r"))


def render_timestamp(col: Column, dt: T.DataType) -> Column:
    """RFC 3339 UTC text of a timestamp, with 0, 3 or 6 fraction digits (the fewest exact)."""
    wall = col
    if isinstance(dt, T.TimestampType):
        # counted from 1970 without a time zone; local times are missing or double twice a year
        seconds = (F.unix_micros(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    text = wall.cast("string")  # a space in the middle, and a fraction without closing zeros
    digits = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    fraction = (F.when(digits == "", "").when(F.length(digits) <= 3, F.concat(
        F.lit("."), F.rpad(digits, 3, "0"))).otherwise(F.concat(F.lit("."), F.rpad(digits, 6, "0"))))
    whole = F.replace(F.regexp_replace(text, r"\.[0-9]+$", ""), F.lit(" "), F.lit("T"))
    return F.concat(whole, fraction, F.lit("Z"))


def render_value(col: Column, dt: T.DataType) -> Column:
    """Non-NULL text of one value; NULL renders as ``NULL``."""
    if isinstance(dt, T.ArrayType):
        inner = F.transform(col, lambda x: render_value(x, dt.elementType))
        text = F.concat(F.lit("["), F.array_join(inner, ","), F.lit("]"))
    elif isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
        text = _escape(col)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        text = render_timestamp(col, dt)
    elif isinstance(dt, T.BinaryType):
        text = F.regexp_replace(F.base64(col), r"[\r\n]", "")
    elif isinstance(dt, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dt, T.NullType):
        text = F.lit(None).cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def render_write(op_word: str, table: str, columns: list[tuple[str, Column, T.DataType]]) -> Column:
    """Line of a write mutation from ``(label, column, type)`` triples in query order."""
    parts = []
    for i, (label, col, dt) in enumerate(columns):
        parts.append(F.lit(("," if i else "") + f"{label}="))
        parts.append(render_value(col, dt))
    return F.concat(F.lit(f"{op_word}({table}{{"), *parts, F.lit("})"))


def render_delete(table: str, columns: list[tuple[Column, T.DataType]]) -> Column:
    """Line of a delete mutation; all columns form one positional key."""
    parts = []
    for i, (col, dt) in enumerate(columns):
        if i:
            parts.append(F.lit(","))
        parts.append(render_value(col, dt))
    return F.concat(F.lit(f"delete({table}{{["), *parts, F.lit("]})"))
