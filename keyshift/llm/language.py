"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language, sentences of a
bounded sample of labelled documents form a raw-content zstandard dictionary. A text is cut into
blocks, each block is compressed with every dictionary, and the language whose blocks are smallest
in total wins. Blocks keep the dictionaries in play to the end of long texts, which would otherwise
soon be compressed from their own past. Case, digits and ASCII punctuation are dropped first, since
they tell layouts apart and not languages.

A prediction is flagged as not ``confident`` when the runner-up is nearly as small.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import read_table

SAMPLE_DOCUMENTS = 200
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 2000
LEVEL = 5
LEAST_MARGIN = 0.01
UNDETERMINED = "und"

_SCHEMA = ("doc_id long, held_out boolean, lang_pred string, score double, margin double, "
           "confident boolean")
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else 32 for b in range(256))
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")


def plain_letters(text: str) -> bytes:
    """The lower-cased words of a text, without ASCII characters that are not letters."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def language_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                          size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from about ``documents`` texts of each.

    Documents are drawn by a hash of their id, at a rate set by the language's row count.
    Distinct sentences of the drawn texts are taken in hash order up to ``size`` bytes. The driver
    receives at most ``documents`` texts a language on average.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rates = {r[0]: documents / r[1] for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return {}
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sentences: dict[str, set[bytes]] = defaultdict(set)
    for lang, text in labelled.where(draw < rate).select("lang", "text").toLocalIterator():
        sentences[lang].update(plain_letters(s) for s in _SENTENCE.findall(text))
    found = {}
    for lang, distinct in sorted(sentences.items()):
        chosen, total = [], 0
        for sentence in sorted(distinct, key=xxhash.xxh3_64_intdigest):
            if total + len(sentence) <= size:
                chosen.append(sentence)
                total += len(sentence) + 1
        found[lang] = b" ".join(chosen)
    return found


def identify(documents: DataFrame, dictionaries: dict[str, bytes], held_out: Column | None = None,
             least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Predict the language of each whole text.

    ``lang_pred`` is the language with the smallest compressed size, or ``und`` for a null text, a
    text without a letter, or when there are no dictionaries. ``margin`` is how much larger the
    runner-up is, relative to the winner; below ``least_margin`` the prediction is not
    ``confident``. ``score`` is the winner's share of the evidence, 0 for ``und``. Repeated rows
    are each predicted; other columns are not read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang, content in dictionaries.items():
            trained = zstandard.ZstdCompressionDict(content,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=LEVEL)
            coders.append((lang, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False)))
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                if not coders or not text or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0, 0.0, False))
                    continue
                letters = plain_letters(text)
                blocks = [letters[at:at + BLOCK_BYTES]
                          for at in range(0, len(letters), BLOCK_BYTES)]
                sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang)
                               for lang, coder in coders)
                best = sizes[0][0]
                margin = sizes[1][0] / best - 1 if len(sizes) > 1 else 1.0
                score = 1 / sum(math.exp(min(0.0, (best - size) / 8)) for size, _ in sizes)
                rows.append((sizes[0][1], score, margin, margin >= least_margin))
            lang, score, margin, sure = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lang, pa.string()),
                 pa.array(score, pa.float64()), pa.array(margin, pa.float64()),
                 pa.array(sure, pa.bool_())],
                names=["doc_id", "held_out", "lang_pred", "score", "margin", "confident"])

    flag = F.lit(False) if held_out is None else held_out
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             flag.alias("held_out"), "text")
            .mapInArrow(predict, _SCHEMA))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four labelled documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(documents, language_dictionaries(documents.where(~held_out)), held_out)
