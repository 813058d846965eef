"""Mutation report and failure log: one text line per mutation, written as sharded text files.

The files are compressed with gzip. Spelled out as text, a batch takes several times its size as
columns, and each report names every column again in every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.functions.render import render_delete, render_write
from keyshift.operators.conform import Conformed, qcol
from keyshift.spec import WriteMode


def mutation_line(c: Conformed, table: str) -> Column:
    """Line of each row of a conformed batch, from the query's own columns and names."""
    if c.mode is WriteMode.DELETE:
        return render_delete(table, [(F.col(qcol(i)), t) for i, t in enumerate(c.types)])
    return render_write(c.mode.word, table,
                        [(label, F.col(qcol(i)), t)
                         for i, (label, t) in enumerate(zip(c.labels, c.types))])


def line_of(batch: DataFrame, table: str, mode: WriteMode | str) -> Column:
    """Line of each row of a batch of query rows, as a column of ``batch``."""
    mode = WriteMode.parse(mode)
    fields = batch.schema.fields
    cols = [F.col(f"`{f.name}`") for f in fields]
    if mode is WriteMode.DELETE:
        return render_delete(table, [(c, f.dataType) for c, f in zip(cols, fields)])
    return render_write(mode.word, table, [(f.name, c, f.dataType) for c, f in zip(cols, fields)])


def render_batch(batch: DataFrame, table: str, mode: WriteMode | str) -> DataFrame:
    """Lines (column ``line``) of a batch of query rows, without reading the destination."""
    labels = batch.columns
    work = batch.toDF(*[qcol(i) for i in range(len(labels))])
    types = [f.dataType for f in batch.schema.fields]
    mode = WriteMode.parse(mode)
    if mode is WriteMode.DELETE:
        line = render_delete(table, [(F.col(qcol(i)), t) for i, t in enumerate(types)])
    else:
        line = render_write(mode.word, table,
                            [(label, F.col(qcol(i)), t)
                             for i, (label, t) in enumerate(zip(labels, types))])
    return work.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str | None) -> bool:
    """Write a ``line`` column as gzipped text files at ``path``, replacing earlier output.

    An unset path (None or empty) writes nothing and returns False.
    """
    if not path:
        return False
    lines.select("line").write.mode("overwrite").text(path, compression="gzip")
    return True
