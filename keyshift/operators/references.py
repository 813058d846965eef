"""Rows that refer to a row of another table which is not there."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.conform import ROW_ID, Conformed
from keyshift.spec import NO_PARENT


def reject_orphans(c: Conformed, keys_of: Callable[[str], DataFrame],
                   keep: Callable[[DataFrame], DataFrame]) -> Conformed:
    """``c`` with ``NO_PARENT`` for rows whose parent is missing, unless they were rejected before.

    ``keys_of`` gives the keys of a table, in key order. A reference that is NULL, in part or
    whole, or not supplied asks for no parent. Each value that the batch refers to is looked up
    once, so a parent with a large share of the rows does no harm, and ``keep`` stores the rows
    found.
    """
    rows = c.df.where(F.col("_reason0").isNull())
    for reference in c.spec.references:
        names = [c.spec.column(name).name for name in reference.columns]
        if not all(name in c.bound for name in names):
            continue
        parts = [f"_r{i}" for i in range(len(names))]
        refers = rows.select(F.col(ROW_ID).alias("_row"), *[
            F.col(c.bound[name]).alias(part) for name, part in zip(names, parts)]).dropna()
        missing = refers.select(*parts).distinct().join(
            keys_of(reference.parent).toDF(*parts), parts, "left_anti")
        orphans = keep(refers.join(missing, parts).select("_row", F.lit(True).alias("_orphan")))
        marked = c.df.join(orphans, F.col(ROW_ID) == F.col("_row"), "left")
        reason = F.coalesce("_reason0", F.when(F.col("_orphan"), F.lit(NO_PARENT)))
        c = replace(c, df=marked.withColumn("_reason0", reason).drop("_row", "_orphan"))
    return c
