"""Session helpers: the shared scratch folder and scoped SQL settings."""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings under which a job's source query is analysed: ANSI arithmetic that raises on overflow,
# and exact decimal arithmetic (DECIMAL(38,9) * 100 stays DECIMAL(38,9) instead of losing scale).
EXACT_ARITHMETIC = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
}

# How table versions and staged batches are stored, which are mostly text and numbers.
STORED = {"compression": "zstd"}


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Staged batches, new table versions of scratch databases and stream checkpoints go below it.
    Without a checkpoint folder, a folder below the session's warehouse directory (shared
    storage, as managed tables live there) is used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = f"{warehouse.rstrip('/')}/_keyshift_scratch"
    return root.rstrip("/")


def unique_name(label: str) -> str:
    """A name that sorts by creation time and never repeats."""
    return f"{label}-{time.time_ns():x}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/{unique_name(label)}"


@contextmanager
def sql_conf(spark: SparkSession, conf: dict[str, str]):
    """Set SQL settings for the duration of the block, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
