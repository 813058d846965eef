"""History rows from a job's result: what each changed key is after the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.apply import join_keys
from keyshift.sources.history import HistorySpec


def changed_rows(keys: DataFrame, after: DataFrame, history: HistorySpec,
                 deleted: bool = False) -> DataFrame:
    """One change per row of ``keys``, the keys that a job wrote or, with ``deleted``, removed.

    A written key comes with its row in ``after``, the table after the job. Only keys take part in
    that join beside the table, so that few of them are broadcast. The tombstone of a removed key
    has NULL in all columns of the image and needs no look at the table.
    """
    if deleted:
        return keys.select(
            *history.key, F.lit(True).alias(history.tombstone),
            *[F.lit(None).cast(after.schema[c].dataType).alias(c) for c in history.image])
    names = [f"_k{i}" for i in range(len(history.key))]
    written = join_keys(after, keys.select(*history.key).toDF(*names), list(history.key), names,
                        "left_semi")
    return written.select(*history.key, F.lit(False).alias(history.tombstone), *history.image)
