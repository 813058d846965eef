"""Declarations of keyed destination tables and of the write modes.

A destination table is declared outside the data: Parquet keeps neither a primary key nor NOT NULL,
length or JSON constraints, so the job carries them in a :class:`TableSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class WriteMode(str, Enum):
    """How each batch row is applied to the destination by primary key."""

    INSERT = "INSERT"
    UPDATE = "UPDATE"
    INSERT_OR_UPDATE = "INSERT_OR_UPDATE"
    REPLACE = "REPLACE"
    DELETE = "DELETE"

    @property
    def word(self) -> str:
        """Operation word used in rendered mutation lines."""
        return self.value.lower()

    @classmethod
    def parse(cls, text: str | WriteMode) -> WriteMode:
        """Parse an exact mode name; any other text is an error."""
        if isinstance(text, WriteMode):
            return text
        try:
            return cls(text)
        except ValueError:
            raise ValueError(f"Unknown write mode: {text!r}") from None


# Metadata key that marks a column of a stored table as JSON.
JSON_METADATA_KEY = "keyshift.json"

# Reason codes of rejected rows, in order of precedence.
UNKNOWN_COLUMN = "UNKNOWN_COLUMN"
BAD_KEY = "BAD_KEY"
BAD_VALUE = "BAD_VALUE"
NO_PARENT = "NO_PARENT"
ALREADY_EXISTS = "ALREADY_EXISTS"
NOT_FOUND = "NOT_FOUND"
APPLIED = "applied"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: T.DataType
    nullable: bool = True
    max_length: int | None = None
    is_json: bool = False


@dataclass(frozen=True)
class Reference:
    """Columns that, unless one is NULL, hold the primary key of a row of the table ``parent``."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """Name, ordered columns, ordered primary key and references of a destination table."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = ()
    _by_lower: dict = field(default=None, compare=False, repr=False, hash=False)

    def __post_init__(self):
        object.__setattr__(self, "_by_lower", {c.name.lower(): c for c in self.columns})
        missing = [k for k in self.key if k.lower() not in self._by_lower]
        if missing:
            raise ValueError(f"key columns {missing} are not columns of {self.name}")
        object.__setattr__(self, "key", tuple(self._by_lower[k.lower()].name for k in self.key))

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, True) for c in self.columns])

    @property
    def null_keys(self) -> bool:
        """Whether a column of the key may be NULL."""
        return any(c.nullable for c in self.key_columns())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec | None:
        """Column by name, ignoring case."""
        return self._by_lower.get(name.lower())

    def marked(self, schema: T.StructType) -> T.StructType:
        """``schema`` with the columns that are declared as JSON marked as such."""
        declared = [self.column(f.name) for f in schema.fields]
        return T.StructType([
            T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, JSON_METADATA_KEY: True})
            if c is not None and c.is_json else f for f, c in zip(schema.fields, declared)])

    def key_columns(self) -> list[ColumnSpec]:
        return [self._by_lower[k.lower()] for k in self.key]

    def renamed(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def referring(self, *references: Reference) -> TableSpec:
        """This declaration with ``references`` to other tables of its database."""
        return replace(self, references=references)

    def with_columns(self, extra: list[ColumnSpec]) -> TableSpec:
        return replace(self, columns=self.columns + tuple(extra))

    @classmethod
    def from_schema(
        cls,
        name: str,
        schema: T.StructType,
        key: list[str] | tuple[str, ...],
        *,
        not_null: tuple[str, ...] = (),
        max_length: dict[str, int] | None = None,
        json_columns: tuple[str, ...] = (),
    ) -> TableSpec:
        """Declare a table from a Spark schema; key columns are NOT NULL."""
        max_length = {k.lower(): v for k, v in (max_length or {}).items()}
        required = {c.lower() for c in (*key, *not_null)}
        js = {c.lower() for c in json_columns}
        cols = tuple(
            ColumnSpec(
                f.name,
                f.dataType,
                nullable=f.name.lower() not in required,
                max_length=max_length.get(f.name.lower()),
                is_json=f.name.lower() in js,
            )
            for f in schema.fields
        )
        return cls(name, cols, tuple(key))


def specs_from_table(specs: DataFrame) -> dict[str, TableSpec]:
    """Read declarations from a table of (table_name, column_name, ordinal, data_type,
    key_position, is_nullable, max_length, is_json) rows.

    The declarations are catalog metadata, one row per declared column, so they are
    collected to the driver; their size is bounded by the number of declared columns.
    """
    rows = specs.select(
        "table_name", "column_name", "ordinal", "data_type", "key_position",
        "is_nullable", "max_length", "is_json",
    ).collect()
    by_table: dict[str, dict] = {}
    for r in rows:
        # a declaration repeated for the same column is a copy; keep one
        by_table.setdefault(r.table_name, {})[r.column_name.lower()] = r
    out = {}
    for table, by_name in by_table.items():
        cols = sorted(by_name.values(), key=lambda r: r.ordinal)
        key = [r.column_name for r in sorted(
            (r for r in cols if r.key_position is not None), key=lambda r: r.key_position)]
        out[table] = TableSpec(
            table,
            tuple(
                ColumnSpec(
                    r.column_name,
                    T.DataType.fromDDL(r.data_type),
                    nullable=bool(r.is_nullable) and r.key_position is None,
                    max_length=r.max_length,
                    is_json=bool(r.is_json),
                )
                for r in cols
            ),
            tuple(key),
        )
    return out
