"""Tables divided by a hash of their key, so that a change rewrites only the parts it touches.

Each part is a partition of a catalog table with a folder of its own. The next version of the table
is another catalog table, whose partitions lead to new folders where something changed and to the
old ones elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.spec import TableSpec

PART = "_part"


def part_of(spec: TableSpec, count: int, names: list[str] | None = None) -> Column:
    """The part of a row; ``names`` are the key's columns where they are called otherwise."""
    keys = [F.col(name).cast(column.data_type)
            for name, column in zip(names or spec.key, spec.key_columns())]
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


@dataclass
class Parts:
    """The current version of a divided table: its rows with the column ``_part``.

    ``touched`` are the parts that :meth:`holding` was last asked for, all parts before that.
    """

    rows: DataFrame
    spec: TableSpec
    count: int
    touched: set[int] = field(default_factory=set)

    def holding(self, keys: DataFrame, names: list[str]) -> DataFrame:
        """The rows of all parts that could hold ``keys``; the others are not read.

        The driver sees the numbers of the parts only.
        """
        found = keys.select(part_of(self.spec, self.count, names)).distinct().collect()
        self.touched = {r[0] for r in found}
        return self.rows.where(F.col(PART).isin(self.touched)).drop(PART)
