"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is sentences that offend. Each sentence gets a
probability from a linear model of its words, and a document is toxic if at least one of its
sentences is: the noisy-or ``1 - prod(1 - p)``. Sentences without any telling word count as clean.
Training fits the sentence model through that
formula from document labels alone, so it also tells which sentences offend.

A word counts through itself and its beginnings of 4 and 5 letters, so that inflected and compound
forms of an offensive stem are recognised.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import read_table

TRAINING_DOCUMENTS = 6000
LEAST_DOCUMENTS = 4
LEAST_DEVIATIONS = 4.0
THRESHOLD = 0.5
LEAST_WEIGHT = 0.1
_STEMS = (4, 5)
_CACHED_WORDS = 50_000
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")

_SCHEMA = ("doc_id long, held_out boolean, score double, predicted int, "
           "offending array<struct<start:int,end:int,score:double>>")


def word_features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in _STEMS if n <= len(word))]


@dataclass
class SentenceModel:
    """Weights of word features, and the bias of sentences that have one."""

    weights: dict[str, float]
    bias: float


def _features(text: str) -> set[str]:
    return {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}


def telling_features(examples: list[tuple[str, int]]) -> list[str]:
    """Features found in toxic documents clearly more often than their share of all documents.

    A feature must exceed the number of toxic documents expected by chance by
    ``LEAST_DEVIATIONS`` standard deviations. Only features of toxic documents are counted.
    """
    base = sum(y for _, y in examples) / len(examples)
    toxic: Counter[str] = Counter()
    for text, label in examples:
        if label:
            toxic.update(_features(text))
    toxic = Counter({f: n for f, n in toxic.items() if n >= LEAST_DOCUMENTS})
    seen: Counter[str] = Counter()
    for text, _ in examples:
        seen.update(_features(text) & toxic.keys())
    return sorted(f for f, n in toxic.items()
                  if n - base * seen[f] >= LEAST_DEVIATIONS * (base * seen[f]) ** 0.5)


def fit_noisy_or(examples: list[tuple[str, int]], steps: int = 600,
                 penalty: float = 1e-5) -> SentenceModel:
    """Fit a :class:`SentenceModel` to documents labelled 0 or 1, by gradient descent (Adam).

    Without examples of both labels, every document gets the same low score.
    """
    labels = np.array([y for _, y in examples], float)
    if not 0 < labels.sum() < len(labels):
        return SentenceModel({}, -12.0)
    index = {f: i for i, f in enumerate(telling_features(examples))}
    feature, sentence, document = [], [], []
    for d, (text, _) in enumerate(examples):
        for s in _SENTENCE.findall(text):
            found = [index[f] for w in set(_WORD.findall(s.lower())) for f in word_features(w)
                     if f in index]
            if found:
                feature += found
                sentence += [len(document)] * len(found)
                document.append(d)
    feature, sentence, document = (np.array(x, np.int64) for x in (feature, sentence, document))

    weights = np.zeros(len(index) + 1)
    weights[-1] = -5.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, weights[feature], len(document)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[document] * p
        gradient = np.append(np.bincount(feature, pull[sentence], len(index)), pull.sum())
        gradient = gradient / len(labels)
        gradient[:-1] += penalty * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({f: float(weights[i]) for f, i in index.items()
                          if abs(weights[i]) >= LEAST_WEIGHT}, float(weights[-1]))


class _Cached(dict):
    """Results of ``of`` by argument, for a bounded number of arguments."""

    def __init__(self, of: Callable):
        super().__init__()
        self.of = of

    def __missing__(self, key):
        if len(self) > _CACHED_WORDS:
            self.clear()
        value = self[key] = self.of(key)
        return value


class SentenceScorer:
    """Applies a :class:`SentenceModel` to texts."""

    def __init__(self, model: SentenceModel):
        self.bias = model.bias
        weights = model.weights
        self.features = _Cached(lambda word: [weights[f] for f in word_features(word)
                                              if f in weights])
        self.stems = ahocorasick.Automaton()
        for stem in {f.rstrip("$") for f in weights}:
            self.stems.add_word(stem, len(stem))
        self.stems.make_automaton()

    def may_tell(self, text: str) -> bool:
        """Whether some word begins like a telling one; settles most texts in one quick pass."""
        return len(self.stems) > 0 and any(
            end < length or not text[end - length].isalpha()
            for end, length in self.stems.iter(text))

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that has a telling word."""
        if not self.may_tell(text.lower()):
            return []
        scored = []
        for m in _SENTENCE.finditer(text):
            found = [x for w in set(_WORD.findall(m[0].lower())) for x in self.features[w]]
            if found:
                z = min(max(sum(found) + self.bias, -30.0), 30.0)
                scored.append((m.start(), m.end(), 1 / (1 + math.exp(-z))))
        return scored


def score_toxicity(documents: DataFrame, model: SentenceModel, held_out: Column | None = None,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Score each whole text and locate its offending sentences.

    ``score`` is the noisy-or over the sentences, 0 for a text that is null, empty or without a
    telling word. ``predicted`` is 1 from ``threshold`` on. ``offending`` holds start and end (in
    code points) and score of the sentences that reach the threshold themselves. Repeated rows are
    each scored; other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model)
        for batch in batches:
            totals, found = [], []
            for text in batch.column("text"):
                scored = scorer.sentences(text.as_py() or "")
                totals.append(1 - math.prod(1 - p for _, _, p in scored))
                found.append([{"start": a, "end": b, "score": p} for a, b, p in scored
                              if p >= threshold])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(totals, pa.float64()),
                 pa.array([int(t >= threshold) for t in totals], pa.int32()),
                 pa.array(found, pa.list_(pa.struct([
                     ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=["doc_id", "held_out", "score", "predicted", "offending"])

    flag = F.lit(False) if held_out is None else held_out
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             flag.alias("held_out"), "text")
            .mapInArrow(score, _SCHEMA))


def without_toxic(documents: DataFrame, model: SentenceModel,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents``, all columns included, whose text scores below ``threshold``.

    Null and empty texts stay.
    """
    @F.arrow_udf("boolean")
    def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = SentenceScorer(model)
        for batch in batches:  # one text at a time becomes a Python string
            yield pa.array([1 - math.prod(1 - p for _, _, p in scorer.sentences(text.as_py() or ""))
                            >= threshold for text in batch], pa.bool_())

    return documents.where(~toxic(F.col("text")))


def is_held_out() -> Column:
    """One document in five, chosen by its id, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_toxicity(documents: DataFrame, labels: DataFrame,
                   sample: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit the model on at most ``sample`` labelled documents, drawn by a hash of their id.

    Ids are drawn first and texts fetched for them alone, so the driver receives ``sample`` texts
    at most.
    """
    drawn = (labels.where(F.col("toxic").isNotNull() & ~is_held_out())
             .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(drawn), "doc_id").orderBy("doc_id")
            .select("text", "toxic").toLocalIterator())
    return fit_noisy_or([(text, int(toxic)) for text, toxic in rows])


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, sf_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, sf_dir, "labels"))
    return score_toxicity(documents, model, is_held_out())
