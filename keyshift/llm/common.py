"""Helpers shared by the corpus operators: tables, staging, words, shingles and numbering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.session import scratch_path

_ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
MAP_BITS = 32_768  # of one bitmap
MOST_MAPS = 2_048  # of 4 KB


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared scratch folder and read back.

    Later steps then read a stored table, so that lost executors cost one reread and not the
    whole plan before it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a string column; null reads as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def split_words(text: bytes, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space; ``lower`` folds only A-Z."""
    return (text.translate(_ASCII_LOWER) if lower else text).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive words, in text order.

    A run's hash is a polynomial in its word hashes, built by doubling the run length, and mixed
    so that its order is unrelated to the words' own. ``seed`` gives independent hashes.
    """
    n = len(hashes) - width + 1
    if width < 1 or n < 1:
        return np.zeros(0, np.uint64)
    base = _BASE + np.uint64(2 * seed)
    done, total, power = 0, np.zeros(n, np.uint64), np.uint64(1)
    block, size, factor = hashes, 1, base
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                total = total + block[done:done + n] * power
                power, done = power * factor, done + size
            if size * 2 > width:
                break
            block = block[:len(block) - size] + block[size:] * factor
            size, factor = size * 2, factor * factor
        total ^= total >> np.uint64(31)
        total = total * _MIX
        total ^= total >> np.uint64(29)
    return total


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles over lower-cased words.

    A shorter text has its whole word sequence as its only shingle; a text without words has
    none.
    """
    hashes = word_hashes(split_words(text, lower=True))
    return np.unique(gram_hashes(hashes, max(1, min(width, len(hashes)))))


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's BIGINT."""
    return np.ascontiguousarray(values).view(np.int64)


def list_array(parts: Iterable[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one NumPy array per row."""
    parts = list(parts)
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str,
             rows_per_bucket: int = 2000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each group, however large the group.

    Rows are dealt by a hash of ``order`` into buckets of about ``rows_per_bucket`` rows, numbered
    within their bucket and shifted by the size of the group's earlier buckets, so no task sees a
    whole group. ``df`` is read three times and should be a stored table.
    """
    buckets = max(1, df.count() // rows_per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
             .drop("_rows"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(shift, [*groups, "_bucket"])
            .withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
            .drop("_bucket", "_place", "_shift"))


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else joins shuffle."""
    return F.broadcast(df) if df.count() <= rows else df.hint("merge")


def _may_be_among(rows: DataFrame, ids: DataFrame, on: list[str], count: int) -> DataFrame:
    """``rows`` with ``_may``, which is false only if a row's ``on`` is surely not among ``ids``.

    Each id sets one bit, at its hash. The bitmaps take 8 MB at most, however many ids there are.
    """
    maps = min(MOST_MAPS, 16 * count // MAP_BITS + 1)
    place = F.pmod(F.xxhash64(*[F.col(c).cast(ids.schema[c].dataType) for c in on]),
                   F.lit(maps * MAP_BITS))

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("_map", F.floor(place / MAP_BITS).cast("int")).withColumn(
            "_bit", (place % MAP_BITS).cast("int"))

    bitmaps = staged(placed(ids).repartition("_map").groupBy("_map").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")), "bitmaps")
    byte = "cast(conv(hex(substring(_bits, cast(_bit div 8 AS int) + 1, 1)), 16, 10) AS int)"
    return (placed(rows).join(F.broadcast(bitmaps), "_map", "left")
            .withColumn("_may", F.expr(f"coalesce(getbit({byte}, _bit % 8) = 1, false)"))
            .drop("_map", "_bit", "_bits"))


def join_ids(rows: DataFrame, ids: DataFrame, on: list[str], limit: int,
             how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``ids``, or (``left_anti``) those that are not among ``ids``.

    At most ``limit`` ids are broadcast. If there are more, rows are shuffled to meet them, but
    only those that may have a match, so that most texts stay where they are.
    """
    count = ids.count()
    if count <= limit:
        return rows.join(F.broadcast(ids), on, how)
    marked = _may_be_among(rows, ids, on, count)
    met = marked.where("_may").drop("_may").join(ids.hint("merge"), on, how)
    return met if how == "inner" else met.unionByName(marked.where("NOT _may").drop("_may"))
