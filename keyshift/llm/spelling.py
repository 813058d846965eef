"""Spelling variants: the words of a corpus that differ by one letter, each led to a common form.

Two words are near if one inserted, deleted or replaced code point turns one into the other. A
word's form is its most frequent near word, if that is at least twice as frequent.

Near words have almost the same letters. With a vector of letter counts for each word, their
squared distance is 1 (a letter more) or 2 (another letter). So the words are put in blocks by
length and by how many letters they have of a few groups of letters. A word can have near words
only in its own block and in those that are one letter away, and it visits half of them, so that
each pair of blocks meets once. In a block, matrix products of the count vectors give all squared
distances at once, and only pairs at 2 or less are compared letter by letter.

The larger the vocabulary, the more groups of letters there are. So blocks stay small.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import _ASCII_LOWER, read_table, staged, texts

SHORTEST = 5
RAREST = 3
LEAD = 2  # how many times more frequent a form must be
DROPS = 97
SLICE = 4096  # words of a block in one task
_WORD = re.compile("[a-zÀ-ÿ]+")
_HELD = 200_000
_ROWS = 512


def lower_words(text: bytes) -> Counter:
    """How often a text has each run of letters, with A-Z in lower case."""
    return Counter(_WORD.findall(text.translate(_ASCII_LOWER).decode("utf-8", "replace")))


def misspelled(word: str, doc_id: int | None, drops: int = DROPS) -> str:
    """``word``, or in one of ``drops`` cases the word without one letter.

    A checksum of document and word decides, so a corpus always has the same misspellings.
    """
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = h % len(word)
    return word if h % drops else word[:at] + word[at + 1:]


def count_words(documents: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST,
                drops: int = DROPS) -> DataFrame:
    """``word`` and ``n`` of the words with enough letters and occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush() -> pa.RecordBatch:
            part = pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                names=["word", "n"])
            held.clear()
            return part

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                for word, n in lower_words(text).items():
                    word = misspelled(word, doc_id, drops)
                    if len(word) >= shortest:
                        held[word] += n
                if len(held) > _HELD:
                    yield flush()
        yield flush()

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def letter_groups(words: int) -> int:
    """Groups of letters for a vocabulary: one more each time it doubles."""
    return min(26, max(2, words.bit_length() - 13))


def _group_counts(groups: int) -> Column:
    """How many letters ``word`` has of each group, as an array."""
    members = ["".join(chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)] if c % groups == g)
               for g in range(groups)]
    return F.array(*[F.length("word") - F.length(F.translate("word", m, "")) for m in members])


def _visits(groups: int) -> Column:
    """Changes of the group counts that lead to the blocks that a word visits.

    Its own block; those with one letter less; and those with one letter of another group instead,
    in one of the two directions.
    """
    steps = [[0] * groups]
    for i in range(groups):
        steps.append([-(k == i) for k in range(groups)])
        steps += [[(k == j) - (k == i) for k in range(groups)] for j in range(i)]
    return F.array(*[F.array(*map(F.lit, s)) for s in steps])


def blocked(words: DataFrame, groups: int, slice_: int = SLICE) -> DataFrame:
    """Words at home in their block and as visitors: ``block``, ``slice``, ``word``, ``n``,
    ``home``.

    A block with more than ``slice_`` words is dealt into slices, and each word of the block and
    each visitor meets all of them.
    """
    counted = staged(words.select("word", "n", _group_counts(groups).alias("_counts")), "letters")
    large = (counted.groupBy(F.xxhash64("_counts").alias("block")).count()
             .where(F.col("count") > slice_)
             .select("block", F.ceil(F.col("count") / slice_).cast("int").alias("_slices")))
    visits = (counted.select("word", "n", "_counts", F.posexplode(_visits(groups)).alias("_v", "_s"))
              .select("word", "n", F.col("_v") == 0, F.zip_with("_counts", "_s", lambda a, b: a + b)
                      .alias("_at"))
              .toDF("word", "n", "home", "_at").where(F.array_min("_at") >= 0)
              .select(F.xxhash64("_at").alias("block"), "word", "n", "home")
              .join(F.broadcast(large), "block", "left"))
    own = F.pmod(F.xxhash64("word"), F.coalesce("_slices", F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    return (visits.select("block", "word", "n", "home", own.alias("_own"), every.alias("slice"))
            .select("block", "slice", "word", "n",
                    (F.col("home") & (F.col("_own") == F.col("slice"))).alias("resident"),
                    F.col("home")))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each, padded with zeros; and the words' lengths."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.zeros((len(words), int(sizes.max()) + 1), np.uint16)
    points[np.arange(points.shape[1]) < sizes[:, None]] = np.frombuffer(
        "".join(words).encode("utf-16-le"), "<u2")
    return points, sizes


def near_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple:
    """Pairs of places, one in ``left`` and one in ``right``, whose words are one edit apart."""
    points, sizes = _letters(words)
    ends = _letters([w[::-1] for w in words])[0]
    used, column = np.unique(points[points > 0], return_inverse=True)
    # squared counts must be exact
    counts = np.zeros((len(words), len(used)), np.float32 if points.shape[1] < 2048 else np.float64)
    np.add.at(counts, (np.repeat(np.arange(len(words)), sizes), column), 1)
    squares, one = (counts ** 2).sum(1)[:, None], np.ones((len(words), 1), counts.dtype)
    # the product of a row of `these` with one of `those` is 2 less their squared distance
    these = np.hstack([2 * counts, -squares, one])[left]
    those = np.hstack([counts, one, 2 - squares])[right].T
    found = []
    for at in range(0, len(left), _ROWS):
        i, j = np.nonzero(these[at:at + _ROWS] @ those >= 0)
        i, j = left[i + at], right[j]
        i, j = i[i != j], j[i != j]
        same_start = (points[i] != points[j]).argmax(1)
        same_end = (ends[i] != ends[j]).argmax(1)
        near = same_start + same_end >= np.maximum(sizes[i], sizes[j]) - 1
        found.append((i[near], j[near]))
    return tuple(np.concatenate(p) for p in zip(*found))


def _compare(table: pa.Table) -> pa.Table:
    """Both directions of each near pair in one slice of a block."""
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    resident, home = (table.column(c).to_numpy() for c in ("resident", "home"))
    i, j = (np.zeros(0, np.int64),) * 2
    if resident.any():
        i, j = near_pairs(words, np.flatnonzero(resident), np.arange(len(words)))
        once = ~home[j] | np.array([words[a] < words[b] for a, b in zip(i, j)], bool)
        i, j = i[once], j[once]
    a, b = np.concatenate([i, j]), np.concatenate([j, i])
    return pa.table({"word": pa.array([words[k] for k in a], pa.string()),
                     "near": pa.array([words[k] for k in b], pa.string()),
                     "near_n": pa.array(n[b], pa.int64())})


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that can be reached, for each word with a ``form``.

    Each pass doubles the steps taken. A form is ``LEAD`` times as frequent as its word, so paths
    have no circles and few steps.
    """
    paths = forms.select("word", F.col("form").alias("root"))
    while True:
        on = paths.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        paths = staged(paths.join(on, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root"),
                               F.col("_next").isNotNull().alias("_moved")), "roots")
        if paths.where("_moved").isEmpty():
            return paths.drop("_moved")


def spelling_variants(documents: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST,
                      lead: int = LEAD, drops: int = DROPS) -> DataFrame:
    """The corpus's words with their forms: ``word``, ``form``, ``root``, ``n``, ``n_near``,
    ``form_n``.

    ``form`` is the near word of largest ``n``, the first in code-point order among equals, if it is
    ``lead`` times as frequent; else it and ``form_n`` are null. ``root`` follows forms to the last.
    Null and empty texts have no words, repeated rows count as often as they occur, a null
    ``doc_id`` reads as empty, and an empty table gives no rows. Other columns are not read.
    """
    words = staged(count_words(documents, shortest, rarest, drops), "words")
    pairs = blocked(words, letter_groups(words.count())).groupBy("block", "slice").applyInArrow(
        _compare, "word string, near string, near_n long")
    best = pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    leads = -F.col("_best.less") >= lead * F.col("n")
    known = staged(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("_best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("_best.less")).alias("form_n")), "forms")
    roots = _roots(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of the folder's documents."""
    return spelling_variants(read_table(spark, sf_dir, "documents"))
