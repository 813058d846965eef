"""Structured Streaming front end: each micro-batch of a feed becomes one bulk-change job.

``foreachBatch`` hands every micro-batch to an ordinary batch job, so a stream gets the same
checks, reasons, reports and failure logs as a batch job. Progress is kept in the stream's
checkpoint. The number of each micro-batch is committed together with the table version that holds
it, so after a stop at any point the batch is either replayed against the old version, overwriting
its own logs with the same lines, or skipped.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from keyshift.sources.database import Database

Batch = tuple[str, int]


def run_stream(source: DataFrame, db: Database, table: str, name: str,
               handle: Callable[[DataFrame, Batch, str], None], checkpoint: str) -> None:
    """Drain ``source`` (a streaming DataFrame) through ``handle(rows, batch, log_folder)``.

    ``handle`` must commit ``batch`` with its last new version of ``table``. The stream runs with
    ``availableNow``: it processes everything present and stops. Called again with the same
    database and checkpoint, it goes on where it stopped.
    """
    stream = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"

    def each(rows: DataFrame, number: int) -> None:
        if number > db.last_batch(table, stream):
            handle(rows, (stream, number), f"{db.warehouse}/_logs/{stream}/batch={number}")

    query = (source.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
