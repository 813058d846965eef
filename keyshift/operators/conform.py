"""Bind a batch to a destination declaration and find the rows that cannot be applied.

Write modes bind query columns to destination columns by name, ignoring case; DELETE binds the
query's columns to the primary key by position. Reasons that concern the whole batch
(``UNKNOWN_COLUMN``, ``BAD_KEY``, a column of the wrong type) apply to every row; ``BAD_VALUE``
is also decided per row (NULL in a NOT NULL column, a string longer than its limit in code
points, invalid JSON in a JSON column). Everything is a projection: no shuffle.

The working DataFrame names query columns ``_q0, _q1, ...`` by position (query names may repeat
or differ only in case) and bound destination columns ``_d0, _d1, ...`` by declared position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.json import json_elements_valid, json_valid
from keyshift.functions.types import fits
from keyshift.spec import BAD_KEY, BAD_VALUE, UNKNOWN_COLUMN, TableSpec, WriteMode

ROW_ID = "_row_id"
# Optional text column of a batch: the row as its source gave it, for the failure log.
SOURCE_LINE = "_source_line"
# Optional column of a batch: among rows with one key, the greatest wins.
RANK = "_rank"


def qcol(i: int) -> str:
    return f"_q{i}"


def dcol(j: int) -> str:
    return f"_d{j}"


@dataclass
class Conformed:
    """A batch bound to a destination: working columns plus ``_reason0`` and ``_bad``."""

    df: DataFrame
    spec: TableSpec
    mode: WriteMode
    labels: list[str]
    types: list[T.DataType]
    bound: dict[str, str] = field(default_factory=dict)  # destination column -> working column
    key_cols: list[str] = field(default_factory=list)  # working columns of the key, in key order
    missing_required: list[str] = field(default_factory=list)  # NOT NULL columns not supplied
    job_reason: str | None = None
    renames: dict[str, str] = field(default_factory=dict)  # bound column -> same-typed query column

    def without_renames(self) -> DataFrame:
        """The working columns minus bound columns that only rename a query column."""
        return self.df.drop(*self.renames)

    def with_renames(self, df: DataFrame) -> DataFrame:
        """Restore the renamed bound columns on a DataFrame from :meth:`without_renames`."""
        return df.select("*", *[F.col(q).alias(d) for d, q in self.renames.items()])

    @property
    def supplied(self) -> list[str]:
        return [c.name for c in self.spec.columns if c.name in self.bound]


def positional(batch: DataFrame) -> tuple[DataFrame, list[str], list[T.DataType]]:
    """Rename the query's columns by position; keep their labels and types."""
    fields = batch.schema.fields
    return (batch.toDF(*[qcol(i) for i in range(len(fields))]),
            [f.name for f in fields], [f.dataType for f in fields])


def _cast(col: Column, source: T.DataType, dest: T.DataType) -> Column:
    if source == dest:
        return col
    return col.try_cast(dest)


def _changed(col: Column, source: T.DataType, carried: Column) -> Column:
    """Whether a value does not come back unchanged from the destination's type."""
    return ~carried.try_cast(source).eqNullSafe(col)


def _exact(source: T.DataType, dest: T.DataType) -> bool:
    return source == dest or isinstance(source, T.NullType) or (
        isinstance(source, T.ArrayType) and isinstance(source.elementType, T.NullType))


def _too_long(col: Column, dt: T.DataType, limit: int) -> Column:
    if isinstance(dt, T.ArrayType):
        return F.exists(col, lambda x: F.length(x) > limit)
    return F.length(col) > limit


def conform(batch: DataFrame, spec: TableSpec, mode: WriteMode | str,
            valid_column: str | None = None) -> Conformed:
    """Bind ``batch`` (query columns, optionally with ``_row_id``) to ``spec`` for ``mode``.

    ``valid_column`` names an optional boolean column of ``batch`` that is not a query column:
    rows where it is false are ``BAD_VALUE`` (for example a field that failed to convert).
    """
    mode = WriteMode.parse(mode)
    if valid_column is None:
        return _conform(batch, spec, mode, None)
    return _conform(batch.withColumnRenamed(valid_column, "_valid_in"), spec, mode, "_valid_in")


def _conform(batch: DataFrame, spec: TableSpec, mode: WriteMode, valid: str | None) -> Conformed:
    extra = [valid] if valid else []
    if valid:
        batch = batch.select(*[F.col(f"`{c}`") for c in batch.columns if c != valid],
                             F.col(valid).alias("_valid_in"))
    has_id = ROW_ID in batch.columns
    special = {ROW_ID, SOURCE_LINE, RANK, *extra}
    fields = [f for f in batch.schema.fields if f.name not in special]
    labels = [f.name for f in fields]
    types = [f.dataType for f in fields]
    positions = [i for i, f in enumerate(batch.schema.fields) if f.name not in special]
    renamed = batch.toDF(*[
        f.name if f.name in special else qcol(positions.index(i))
        for i, f in enumerate(batch.schema.fields)])
    if not has_id:
        renamed = renamed.withColumn(ROW_ID, F.monotonically_increasing_id())

    decl = {c.name: j for j, c in enumerate(spec.columns)}
    job_reason: str | None = None
    bound: dict[str, str] = {}
    exprs: list[Column] = []
    bad: list[tuple[str, Column]] = []  # (destination column, condition), in declared order
    missing_required: list[str] = []
    renames: dict[str, str] = {}

    if mode is WriteMode.DELETE:
        keys = spec.key_columns()
        if len(types) != len(keys) or any(not fits(t, k.data_type) for t, k in zip(types, keys)):
            job_reason = BAD_KEY
        key_cols = []
        for i, k in enumerate(keys):
            j = decl[k.name]
            if job_reason is None:
                exprs.append(_cast(F.col(qcol(i)), types[i], k.data_type).alias(dcol(j)))
                if types[i] == k.data_type:
                    renames[dcol(j)] = qcol(i)
                elif not _exact(types[i], k.data_type):
                    bad.append((k.name, _changed(F.col(qcol(i)), types[i], F.col(dcol(j)))))
            else:
                exprs.append(F.lit(None).cast(k.data_type).alias(dcol(j)))
            bound[k.name] = dcol(j)
            key_cols.append(dcol(j))
    else:
        matched: dict[int, int] = {}
        unknown = []
        for i, label in enumerate(labels):
            c = spec.column(label)
            if c is None:
                unknown.append(label)
            else:
                matched[i] = decl[c.name]
        supplied = {spec.columns[j].name for j in matched.values()}
        if unknown:
            job_reason = UNKNOWN_COLUMN
        elif any(k not in supplied for k in spec.key):
            job_reason = BAD_KEY
        elif any(not fits(types[i], spec.columns[j].data_type) for i, j in matched.items()):
            job_reason = BAD_VALUE
        for i, j in matched.items():
            c = spec.columns[j]
            if job_reason is None:
                v = _cast(F.col(qcol(i)), types[i], c.data_type)
                if types[i] == c.data_type:
                    renames[dcol(j)] = qcol(i)
            else:
                v = F.lit(None).cast(c.data_type)
            exprs.append(v.alias(dcol(j)))
            bound[c.name] = dcol(j)
        key_cols = [bound.get(k, None) for k in spec.key]
        sources = {j: i for i, j in matched.items()}
        if job_reason is None:
            for j, c in enumerate(spec.columns):
                if c.name not in bound:
                    if not c.nullable:
                        missing_required.append(c.name)
                    continue
                col = F.col(dcol(j))
                conds = []
                i = sources[j]
                if not _exact(types[i], c.data_type):
                    conds.append(_changed(F.col(qcol(i)), types[i], col))
                if not c.nullable:
                    conds.append(col.isNull())
                if c.max_length is not None and isinstance(
                        c.data_type, (T.StringType, T.ArrayType)):
                    conds.append(F.coalesce(_too_long(col, c.data_type, c.max_length), F.lit(False)))
                if c.is_json and isinstance(c.data_type, T.StringType):
                    conds.append(~F.coalesce(json_valid(col), F.lit(True)))
                elif c.is_json and isinstance(c.data_type, T.ArrayType):
                    conds.append(~F.coalesce(json_elements_valid(col), F.lit(True)))
                if conds:
                    cond = conds[0]
                    for x in conds[1:]:
                        cond = cond | x
                    bad.append((c.name, cond))
        elif job_reason == BAD_VALUE:
            bad = [(spec.columns[j].name, F.lit(True)) for i, j in matched.items()
                   if not fits(types[i], spec.columns[j].data_type)]

    if valid and job_reason is None:
        bad.append(("_conversion", ~F.coalesce(F.col("_valid_in"), F.lit(True))))
    if mode in (WriteMode.INSERT, WriteMode.REPLACE) and missing_required:
        bad = sorted(bad + [(m, F.lit(True)) for m in missing_required],
                     key=lambda x: decl.get(x[0], len(decl)))
    if bad:
        bad_col = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in bad]),
                           lambda x: x.isNotNull())
    else:
        bad_col = F.array().cast("array<string>")
    work = renamed.select("*", *exprs).withColumn("_bad", bad_col)
    if job_reason is not None and job_reason != BAD_VALUE:
        reason0 = F.lit(job_reason)
    elif job_reason == BAD_VALUE:
        reason0 = F.lit(BAD_VALUE)
    else:
        reason0 = F.when(F.size("_bad") > 0, F.lit(BAD_VALUE))
    work = work.withColumn("_reason0", reason0.cast("string"))
    return Conformed(work, spec, mode, labels, types, bound, key_cols, missing_required,
                     job_reason, renames)
