"""Quality rules by distribution divergence.

A document is compared with its language twice: by how its characters fall into classes, and by
how its words fall onto the language's common words. Each comparison is a Jensen-Shannon distance
(0: same distribution, 1: nothing in common) between the document's histogram and the one summed
over all documents of the language. Texts below a minimum length are not judged, since their
histograms say little.

Fixed rules come first: a text of fewer than 10 words, or with more than a fifth of its words in
repeated 5-word windows, fails.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import (
    gram_hashes, read_table, split_words, staged, texts, word_hashes)

COMMON_SHARE = 0.002
LEAST_WORDS = 50
LEAST_CHARS = 200
MOST_CLASS_DISTANCE = 0.31
MOST_WORD_DISTANCE = 0.44
WINDOW = 5

# Letters without case and combining marks count as lower.
CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other")
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(_SYMBOLS)))
_EDGES = b"!\"'(),-.:;?[]"

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, kept boolean, class_distance double, "
           "word_distance double")


_CATEGORIES = {"L": 0, "M": 0, "Lu": 1, "Lt": 1, "N": 2, "Z": 3, "P": 4, "S": 5, "C": 6}


def _class_of(code: int) -> int:
    char = chr(code)
    if code >= 128:
        category = unicodedata.category(char)
        return _CATEGORIES.get(category, _CATEGORIES[category[0]])
    if char.islower():
        return 0
    if char.isupper():
        return 1
    if char.isdigit():
        return 2
    if char in " \t\n\r\v\f":
        return 3
    if char in "!\"'(),-.:;?":
        return 4
    return 5 if code > 32 and code != 127 else 6


_HELD = 200_000
_ASCII_CLASSES = np.array([_class_of(code) for code in range(128)], np.uint8)


def class_histogram(text: bytes) -> np.ndarray:
    """Characters of a text in each of ``CLASSES``."""
    if text.isascii():
        return np.bincount(_ASCII_CLASSES[np.frombuffer(text, np.uint8)], minlength=len(CLASSES))
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    found, times = np.unique(points, return_counts=True)
    return np.bincount([_class_of(code) for code in found.tolist()], times,
                       minlength=len(CLASSES)).astype(np.int64)


def bare_words(text: bytes) -> list[bytes]:
    return [w.strip(_EDGES) for w in split_words(text, lower=True)]


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 if either is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


@dataclass
class LanguageReference:
    """Histograms of a language: character classes, and common words with all others last."""

    classes: np.ndarray
    common: dict[bytes, int]
    words: np.ndarray


def language_references(documents: DataFrame,
                        share: float = COMMON_SHARE) -> dict[str, LanguageReference]:
    """References from all documents with a language.

    Common words make up at least ``share`` of their language's words. All words are counted in
    Spark, and the driver sees at most ``1 / share`` of them for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, str, bytes]] = Counter()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*((*key, n) for key, n in held.items()))) or [()] * 4
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in
                 zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64()))],
                names=["lang", "kind", "item", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
                words = Counter(bare_words(text))
                held[lang, "all", b""] += words.total()
                for word, n in words.items():
                    held[lang, "word", word] += n
                for number, n in enumerate(class_histogram(text).tolist()):
                    held[lang, "class", bytes([number])] += n
                if len(held) > _HELD:
                    yield flush()
        yield flush()

    counts = staged(
        documents.where(F.col("lang").isNotNull()).select("lang", "text")
        .mapInArrow(count, "lang string, kind string, item binary, n long")
        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")), "language-counts")
    totals = counts.where("kind = 'all'").select("lang", F.col("n").alias("total"))
    common = (counts.where("kind = 'word' AND item <> X''").join(F.broadcast(totals), "lang")
              .where(F.col("n") >= share * F.col("total")).drop("total"))
    found: dict[str, dict[str, dict[bytes, int]]] = defaultdict(lambda: defaultdict(dict))
    for lang, kind, item, n in common.union(counts.where("kind <> 'word'")).collect():
        found[lang][kind][bytes(item)] = n
    references = {}
    for lang, parts in found.items():
        classes = np.array([parts["class"].get(bytes([i]), 0) for i in range(len(CLASSES))], float)
        names = sorted(parts["word"])
        words = np.array([parts["word"][w] for w in names] + [0], float)
        words[-1] = parts["all"][b""] - words.sum()
        references[lang] = LanguageReference(classes, {w: i for i, w in enumerate(names)}, words)
    return references


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside ``width``-word windows that occur twice or more in the text."""
    grams = gram_hashes(word_hashes(words), width)
    if not len(grams):
        return 0
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def judge(documents: DataFrame, references: dict[str, LanguageReference],
          class_limit: float = MOST_CLASS_DISTANCE,
          word_limit: float = MOST_WORD_DISTANCE) -> DataFrame:
    """Apply the fixed rules and the divergence limits to each whole text.

    A document without a language, or with one that has no reference, is compared with the
    nearest reference; without references it passes on the fixed rules alone. A null text has no
    words and fails. Repeated rows are each judged; extra columns are not read.
    """
    def distances(text: bytes, lang: str | None) -> tuple[float, float]:
        those = [references[lang]] if lang in references else references.values()
        classes = class_histogram(text)
        words = bare_words(text)
        found = []
        for r in those:
            at = [r.common.get(w, -1) for w in words]
            histogram = np.bincount(np.array(at, np.int64) % len(r.words), minlength=len(r.words))
            found.append((divergence(classes, r.classes) if len(text) >= LEAST_CHARS else 0.0,
                          divergence(histogram, r.words) if len(words) >= LEAST_WORDS else 0.0))
        return min(found, key=sum, default=(0.0, 0.0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(batch.column("doc_id").to_pylist(),
                                          batch.column("lang").to_pylist(), texts(batch)):
                words = text.split()
                n = len(words)
                joined = b"".join(words)
                repeats = repeated_window_words(words)
                failed = n < 10 or 100 * repeats > 20 * n
                by_class, by_word = distances(text, lang)
                kept = not failed and by_class <= class_limit and by_word <= word_limit
                rows.append((doc_id, n, len(joined.decode("utf-8", "replace")),
                             len(text.translate(None, _NOT_SYMBOLS)), repeated_lines(text),
                             repeats, failed, kept, by_class, by_word))
            columns = list(zip(*rows)) or [()] * 10
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=re.findall(r"(\w+) \w+(?:,|$)", _SCHEMA))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
            .mapInArrow(apply, _SCHEMA))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts on every document, against references from all documents."""
    documents = read_table(spark, sf_dir, "documents")
    return judge(documents, language_references(documents))
