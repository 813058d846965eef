"""Removal of long passages that repeat across documents, by seed and extend.

A repeat is a run of 50 or more words that an earlier document (one with a smaller id) also has.

1. Seeds: every 50-word window is represented by the smallest hash among its 16-word runs
   (winnowing). Neighbouring windows mostly share it, so a document has few seeds, yet equal
   windows always have equal ones.
2. Documents meet on seeds. Seeds of a single document are dropped, and with them nearly all text.
3. Extend: around the seeds that are left, matches grow to both sides window by window. Each window
   is looked up together with its seed; where an earlier document has both, the words repeat.
4. Overlapping and adjoining windows join to maximal repeats.

Documents that are equal as a whole are settled first and take no part in the search. Windows are
compared by their smallest owner, so a passage in a third of all documents costs one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.llm.common import (
    broadcast_if_small, gram_hashes, list_array, read_table, signed, split_words, staged, texts,
    word_hashes)

LENGTH = 50
SEED = 16
BROADCAST_ROWS = 1_000_000
_ROWS_AT_ONCE = 200_000


def window_seeds(hashes: np.ndarray, length: int = LENGTH, seed: int = SEED) -> np.ndarray:
    """The smallest hash of ``seed``-word runs in each window of ``length`` words."""
    least = gram_hashes(hashes, seed)
    left, step = length - seed, 1
    while left > 0 and len(least):
        step = min(step, left)
        least = np.minimum(least[:-step], least[step:])
        left, step = left - step, step * 2
    return least


def _seeded(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, seeds = [], [], []
            for text in texts(batch):
                words = split_words(text)
                sizes.append(len(words))
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                seeds.append(signed(np.unique(window_seeds(word_hashes(words), length)))
                             if len(words) >= length else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), list_array(seeds, pa.int64())],
                names=["doc_id", "n_words", "digest", "seeds"])

    return documents.mapInArrow(
        find, "doc_id long, n_words long, digest binary, seeds array<long>")


def _extended(documents: DataFrame, marked: DataFrame, length: int) -> DataFrame:
    """Windows around shared seeds: ``seed``, ``window`` (a hash), ``doc_id``, ``start``."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            lists = batch.column("seeds")
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(),
                                                   texts(batch))):
                hashes = word_hashes(split_words(text))
                own = window_seeds(hashes, length)
                shared = lists[i].values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(own, shared))
                windows = gram_hashes(hashes, length, seed=1)[starts]
                found.append((own[starts], windows, np.full(len(starts), doc_id), starts))
                rows += len(starts)
                if rows >= _ROWS_AT_ONCE:
                    yield to_batch(found)
                    found, rows = [], 0
            if found:
                yield to_batch(found)

    def to_batch(found: list[tuple]) -> pa.RecordBatch:
        seed, window, doc_id, start = (np.concatenate(c) for c in zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(signed(seed)), pa.array(signed(window)), pa.array(doc_id, pa.int64()),
             pa.array(start, pa.int32())], names=["seed", "window", "doc_id", "start"])

    return (documents.join(broadcast_if_small(marked, BROADCAST_ROWS), "doc_id")
            .select("doc_id", "text", "seeds")
            .mapInArrow(extend, "seed long, window long, doc_id long, start int"))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Maximal repeats of each document that has some: ``doc_id``, ``spans``.

    ``spans`` lists word positions ``from`` and ``to`` (exclusive), in order. Null and empty texts
    and those shorter than ``length`` words have none. Rows without a ``doc_id`` take no part; rows
    that repeat one are the same document, and their texts should be equal.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeded = staged(_seeded(documents, length), "seeds").where(F.col("n_words") >= length)
    firsts = staged(seeded.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-texts")
    copies = (seeded.join(firsts.where("copies > 1").drop("copies"), "digest")
              .where("doc_id > first")
              .select("doc_id", F.lit(0).alias("from"), F.col("n_words").cast("int").alias("to")))
    seeds = (seeded.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode("seeds").alias("seed")))
    shared = staged(seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .where("a < b").select("seed"), "shared-seeds")
    marked = staged(seeds.join(shared, "seed").groupBy("doc_id").agg(
        F.collect_set("seed").alias("seeds")), "marked")
    windows = staged(_extended(documents, marked, length), "windows")
    owners = staged(windows.groupBy("seed", "window").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last").drop("last"), "owners")
    starts = (windows.join(owners, ["seed", "window"]).where("doc_id > owner")
              .select("doc_id", "start").distinct())
    by_start = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(by_start) + length, F.lit(True))
    repeats = (starts.withColumn("_new", apart.cast("int"))
               .withColumn("_run", F.sum("_new").over(by_start))
               .groupBy("doc_id", "_run").agg(F.min("start").alias("from"),
                                              (F.max("start") + length).alias("to"))
               .drop("_run"))
    return repeats.union(copies).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans"))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the words of its repeats.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that stay, joined by one
    space. Every input row gives a row; extra columns are not read. See :func:`repeated_spans`.
    """
    spans = staged(repeated_spans(documents, length), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(texts(batch), batch.column("spans").to_pylist()):
                words = split_words(text)
                rest, at = [], 0
                for span in spans or ():
                    rest += words[at:span["from"]]
                    at = span["to"]
                rest += words[at:]
                sizes.append(len(words))
                removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(broadcast_if_small(spans, BROADCAST_ROWS), "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))


def remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the folder without repeated passages, as a digest of what stays."""
    return without_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
