"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with an end mark and cut only where they are longer than a
sequence. Pieces are then packed by best-fit decreasing: longest first, each into the open
sequence with the least room that still holds it. A segment tree over the possible remaining
capacities finds that sequence in logarithmic time.

Pieces of one length are interchangeable, so the packing itself needs only the count of pieces of
each length, which is at most ``capacity`` numbers for a corpus of any size. It runs on the whole
corpus at once and returns a plan of runs ("pieces 0 to 999 of length 812 go, two each, into
sequences 5000 to 5499"); Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyshift.llm.common import numbered, read_table, staged, texts

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# how the tokenizer divides text
_WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RANK_BITS = 48

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """A tokenizer's vocabulary as byte strings, with a space for the end of a word.

    A space never stands inside a word, and joining a word's last byte to its end comes before all
    other merges. So merging by these ranks gives the tokenizer's own ids. None for tokenizers of
    another kind, those that split text in another way or do not mark the ends of words.
    """
    config = json.loads(tokenizer_json)
    model, splitter = config["model"], config["pre_tokenizer"] or {}
    first = (splitter.get("pretokenizers") or [splitter])[0]
    ends = model.get("end_of_word_suffix")
    kinds = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
    if (not ends or kinds != ["NFC", "Replace", "Lowercase"]
            or first.get("pattern") != {"Regex": _WORD_PARTS}):
        return None
    # printable bytes stand for themselves in the file, the others for the characters from 256 on
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = set(special_tokens(tokenizer_json))
    return {bytes(byte_of[c] for c in token.removesuffix(ends)) + b" " * token.endswith(ends): rank
            for token, rank in model["vocab"].items() if token not in special}


def special_tokens(tokenizer_json: str) -> list[str]:
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


class TextEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    With ``ranks`` the parts of words are marked by a space and merged in one go, several times
    faster than by the tokenizer. Texts that hold a special token or characters on which Unicode
    versions differ are left to the tokenizer, as all are without ``ranks``. It takes much memory,
    so it is made for the first such text only.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None,
                 special: list[str] | None = None):
        self.tokenizer_json = tokenizer_json
        self.special = special_tokens(tokenizer_json) if special is None else special
        self.merger = ranks and tiktoken.Encoding(
            "words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
        # all that ends the word part before it, besides a space
        self.breaks = regex.compile(
            r"'(?:[stmd]|re|ve|ll)|\p{N}|[^\S ]+|[^\s\p{L}\p{N}]+")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        return Tokenizer.from_str(self.tokenizer_json)

    def __call__(self, text: str) -> bytes:
        if (not self.merger or any(token in text for token in self.special)
                or not text.isascii() and any(category(c) == "Cn" for c in set(text))):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            # letters change case one by one, also a sigma at the end of a word
            lowered = normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            ids = self.merger.encode_ordinary(self.breaks.sub(r" \g<0> ", lowered) + " ")
        return np.frombuffer(array("I", ids), np.uint32).astype("<u4", copy=False).tobytes()


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids_crc32``. A null or empty text is the end mark alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    ranks, special = word_ranks(tokenizer_json), special_tokens(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer_json, ranks, special)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids = encode(text.decode("utf-8", "replace")) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, _PIECES))


class CapacityTree:
    """Segment tree over remaining capacities; finds the tightest one with an open sequence."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of ``length`` or more that has an open sequence."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is a subtree to the right
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        return node - self.leaves


@dataclass
class PackingPlan:
    """Runs of equally long pieces and the sequences they go to, sorted by length and rank.

    Pieces ``rank``, ``rank + 1``, ... of ``length`` fill sequences from ``sequence`` on,
    ``each`` per sequence, from ``offset`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Best-fit decreasing over ``counts`` (pieces of each length)."""
    tree = CapacityTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}  # room: runs of open sequences (first, count)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, there = capacity, sequences, -(-left // (capacity // length))
                sequences += there
            else:
                first, there = rooms[room].pop()
                if not rooms[room]:
                    tree.mark(room, False)
            # a sequence that took one piece is now the tightest, so it takes all that fit
            each = min(room // length, left)
            used = min(there, left // each)
            runs.append((length, rank, each, first, capacity - room))
            rank, left = rank + used * each, left - used * each
            for start, count, rest in ((first, used, room - each * length),
                                       (first + used, there - used, room)):
                if count and rest:
                    rooms.setdefault(rest, []).append((start, count))
                    tree.mark(rest, True)
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 5).T
    return PackingPlan(*columns, sequences)


def pack(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
         end_id: int = END_ID) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``, their place.
    Repeated rows are packed once each; an empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    pieces = staged(token_pieces(documents, tokenizer_json, capacity, end_id), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    keys = (plan.length << _RANK_BITS) + plan.rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1
            nth = rank - plan.rank[run]
            sequence = plan.sequence[run] + nth // plan.each[run]
            offset = plan.offset[run] + nth % plan.each[run] * length
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    return ranked.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def tokenizer_text(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer's JSON from ``folder``, by default the one that TOKENIZER_DIR names.

    The driver reads it once and sends it with the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the folder, packed into 4096-token sequences."""
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_text())
