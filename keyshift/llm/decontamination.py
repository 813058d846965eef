"""Benchmark decontamination by a prefix-filtered set join.

A document is contaminated where it contains a window of a benchmark item: ``WINDOW`` consecutive
words, or the whole of a shorter item. A window can only occur where all its shingles do, so its
rarest one is enough to find every candidate:

1. the corpus is searched once for the benchmark's shingles (3 words, or a shorter item's all),
   keeping each match's position and surroundings;
2. shingles are ordered by their number of matches, and each window is joined on its rarest;
   windows with a shingle that never occurs drop out here;
3. position and length bounds reject windows that would start or end outside the document;
4. the rest are verified word by word.

Everything is DataFrame functions. The shingles' hashes are broadcast only if they are measured to
fit; otherwise the join shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.llm.common import broadcast_if_small, read_table, staged

WINDOW = 10
SHINGLE = 3
BROADCAST_ROWS = 1_000_000  # hashes of 8 bytes
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """Lower-cased words: runs of digits, letters and characters beyond ASCII. Null has none."""
    column = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(column) == F.length(column)
    lowered = F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, _UPPER, _LOWER))
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """One row per shingle: the other columns, its position ``_at`` (from 0) and ``_key``."""
    shifted = [F.slice("_words", i + 1, F.greatest(F.size("_words") - i, F.lit(0)))
               for i in range(width)]
    long_enough = texts.where(F.size("_words") >= width)
    exploded = long_enough.select("*", F.posexplode(F.arrays_zip(
        *[s.alias(f"w{i}") for i, s in enumerate(shifted)])).alias("_at", "_shingle"))
    return (exploded.where(F.col("_at") <= F.size("_words") - width)
            .withColumn("_key", F.xxhash64(*[F.col("_shingle").getField(f"w{i}")
                                             for i in range(width)])).drop("_shingle"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``_window`` (its words) and ``_items`` (ids having it)."""
    items = benchmark.select("item_id", words_of().alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    return (items.select("item_id", "_words", F.explode(starts).alias("_start"))
            .select("item_id", F.slice("_words", F.col("_start"), window).alias("_window"))
            .groupBy("_window").agg(F.collect_set("item_id").alias("_items")))


def window_matches(documents: DataFrame, windows: DataFrame, window: int = WINDOW,
                   broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every occurrence of a window: ``doc_id``, ``_start`` (from 0), ``_length``, ``_items``."""
    texts = documents.select("doc_id", words_of().alias("_words"))
    parts = windows.withColumn("_words", F.col("_window"))
    lengths = [r[0] for r in windows.select(F.least(F.size("_window"), F.lit(SHINGLE)))
               .distinct().collect()]
    found = []
    for width in sorted(lengths):
        own = staged(_shingles(parts.where(F.least(F.size("_window"), F.lit(SHINGLE)) == width),
                               width).drop("_words"), "window-shingles")
        keys = broadcast_if_small(own.select("_key").distinct(), broadcast_rows)
        before = F.greatest(F.col("_at") - window, F.lit(0))
        matches = staged(
            _shingles(texts, width).join(keys, "_key")
            .select("doc_id", "_key", "_at", before.alias("_from"),
                    F.size("_words").alias("_n_words"),
                    F.slice("_words", before + 1, 2 * window + SHINGLE).alias("_around")),
            "shingle-matches")
        counts = matches.groupBy("_key").agg(F.count(F.lit(1)).alias("_matches"))
        rarest = (own.join(counts, "_key", "left").groupBy("_window").agg(
            F.min(F.struct(F.coalesce("_matches", F.lit(0)).alias("n"), "_key", "_at")).alias("r"),
            F.first("_items").alias("_items"))
            .where(F.col("r.n") > 0)
            .select("_window", "_items", F.col("r._key").alias("_key"),
                    F.col("r._at").alias("_offset")))
        start = F.col("_at") - F.col("_offset")
        length = F.size("_window")
        found.append(
            matches.join(staged(rarest, "rarest-shingles"), "_key")
            .where((start >= 0) & (start + length <= F.col("_n_words")))
            .where(F.slice("_around", start - F.col("_from") + 1, length) == F.col("_window"))
            .select("doc_id", start.alias("_start"), length.alias("_length"), "_items"))
    if not found:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, _start int, _length int, _items array<long>")
    return reduce(DataFrame.unionAll, found)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a benchmark window, and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted as strings) and
    ``contaminated``. Null and empty texts have no words and are clean, as is everything if the
    benchmark has no words. Repeated items count by ``item_id``; rows that repeat a ``doc_id`` are
    one document in several copies, and a row without one counts as clean. Extra columns are not
    read.
    """
    hits = staged(window_matches(documents, benchmark_windows(benchmark, window), window),
                  "window-matches")
    end = F.col("_start") + F.col("_length")
    before = Window.partitionBy("doc_id").orderBy("_start", "_length").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = (hits.select("doc_id", "_start", "_length").distinct()
               .withColumn("_done", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("doc_id").agg(F.sum(F.greatest(
                   end - F.greatest("_start", "_done"), F.lit(0))).alias("n_hit")))
    items = (hits.select("doc_id", F.explode(F.col("_items").cast("array<string>")).alias("_item")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("_item")).alias("items")))
    sizes = documents.select("doc_id", F.size(words_of()).cast("long").alias("n_words"))
    return (sizes.join(covered.join(items, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame,
                         window: int = WINDOW) -> DataFrame:
    """The rows of ``documents``, all columns included, that contain no benchmark window."""
    hit = staged(window_matches(documents, benchmark_windows(benchmark, window), window)
                 .select("doc_id").distinct(), "contaminated")
    return documents.join(broadcast_if_small(hit, BROADCAST_ROWS), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contamination of every document by the folder's benchmark."""
    return contamination(read_table(spark, sf_dir, "documents"),
                         read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
