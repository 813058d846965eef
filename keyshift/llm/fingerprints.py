"""Near-duplicate documents by SimHash fingerprints, joined through binary tries.

A fingerprint has 64 bits. Each bit is the majority vote of the hashes of all word shingles of a
text, so texts with much in common differ in few bits. Documents whose fingerprints differ in
``budget`` bits or fewer are linked, and links are followed to connected components.

1. Equal fingerprints collapse into one, however many documents have it.
2. Cut into ``budget + 1`` or more blocks of bits, two linked fingerprints agree in all but
   ``budget`` of them. Each fingerprint is therefore dealt once for every choice of agreeing
   blocks, with these bits in front. Those that begin alike form a cell.
3. The fingerprints of a task are the leaves of a binary trie, each cell a node of it. Pairs of
   nodes are followed down together. Their differing bits add up, and a pair is given up once
   they exceed the budget or once all leaves below are connected already.
4. Cells above ``CROWD`` fingerprints are cut into more and smaller blocks instead. With 16 blocks
   no cell can hold more than 65,536 different fingerprints, so this ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import read_table, signed, split_words, staged, texts
from keyshift.llm.similarity import components

WIDTH = 4
BUDGET = 4
SEED = 42
BLOCKS = (5, 6, 8, 16)  # ever smaller blocks of bits
CELL = 256  # fingerprints that a cell should hold on average
CROWD = 1 << 16
BUCKET = 20_000
_VOTES = 1 << 16
_PAIRS = 1 << 17


def fingerprint(text: bytes, width: int = WIDTH, seed: int = SEED) -> int:
    """Bits that are set in more than half of the hashes of a text's ``width``-word shingles.

    Repeated shingles count each time. A shorter text is one shingle; one without words gives 0.
    """
    words = split_words(text, lower=True)
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    cuts = zip([0, *ends], ends[min(width, len(words)) - 1:])
    votes, total = np.zeros(64, np.int64), 0
    for part in batched((xxhash.xxh64_intdigest(line[a:b - 1], seed) for a, b in cuts), _VOTES):
        hashes = np.array(part, "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.uint32)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = WIDTH, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as a BIGINT) of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, width, seed) for t in texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(found))],
                                             names=["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sign, "doc_id long, fingerprint long"))


def block_choices(blocks: int, budget: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Orders of the 64 bits, one for each choice of ``blocks - budget`` blocks to come first.

    Each is the number of bits in front and all blocks as (lowest bit, width), front first.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    every = [(a, b - a) for a, b in zip(edges, edges[1:])]
    choices = []
    for front in combinations(every, blocks - budget):
        rest = [b for b in every if b not in front]
        choices.append((sum(width for _, width in front), [*front, *rest]))
    return choices


def reordered(codes: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """``codes`` with their blocks of bits in the given order, highest first."""
    out = np.zeros_like(codes)
    for low, width in order:
        mask = np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | ((codes >> np.uint64(low)) & mask)
    return out


def _connect(home: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``home`` (each item's component, named by its first item) after adding links."""
    while True:
        x, y = home[a], home[b]
        apart = x != y
        if not apart.any():
            return home
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(home, np.maximum(x, y), np.minimum(x, y))
        while (home[home] != home).any():
            home = home[home]


def trie_components(codes: np.ndarray, shared: int, budget: int = BUDGET) -> np.ndarray:
    """Components of sorted, distinct ``codes`` that agree in their first ``shared`` bits.

    Two codes link if they differ in ``budget`` bits or fewer. Returns, for each code, the place of
    the first code of its component. A node of the trie is a range of the sorted codes.
    """
    n = len(codes)
    home, breaks = np.arange(n), np.arange(n)
    ones: dict[int, np.ndarray] = {}

    def middle(level: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Where the codes with a 1 at ``level`` begin in each node."""
        if level not in ones:
            bit = (codes >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        return hi - (ones[level][hi] - ones[level][lo])

    cell = codes >> np.uint64(64 - shared)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    # a node with itself is (level, lo, hi), two nodes are (level, lo, hi, lo, hi, differing bits)
    stack: list[tuple] = [(shared, starts, np.append(starts[1:], n))]
    while stack:
        level, *parts = stack.pop()
        if len(parts[0]) > _PAIRS:
            stack.append((level, *(p[_PAIRS:] for p in parts)))
            parts = [p[:_PAIRS] for p in parts]
        if len(parts) == 2:
            lo, hi = parts
            wide = breaks[hi - 1] != breaks[lo]
            lo, hi = lo[wide], hi[wide]
            if len(lo):
                mid = middle(level, lo, hi)
                both = (lo < mid) & (mid < hi)
                stack.append((level + 1, lo[both], mid[both], mid[both], hi[both],
                              np.ones(both.sum(), np.int64)))
                # on top of the stack: the halves with themselves, which connect what is close
                lo, hi = np.concatenate([lo, mid]), np.concatenate([mid, hi])
                stack.append((level + 1, lo[lo < hi], hi[lo < hi]))
            continue
        a, a_end, b, b_end, differ = parts
        open_ = ((home[a] != home[b]) | (breaks[a_end - 1] != breaks[a])
                 | (breaks[b_end - 1] != breaks[b]))
        a, a_end, b, b_end, differ = (p[open_] for p in (a, a_end, b, b_end, differ))
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(codes[x] ^ codes[y]) <= budget
        if near.any():
            home = _connect(home, x[near], y[near])
            breaks = np.concatenate([[0], np.cumsum(home[1:] != home[:-1])])
        a, a_end, b, b_end, differ = (p[~single] for p in (a, a_end, b, b_end, differ))
        if len(a):
            a_mid, b_mid = middle(level, a, a_end), middle(level, b, b_end)
            sides = [(a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ),
                     (a, a_mid, b_mid, b_end, differ + 1), (a_mid, a_end, b, b_mid, differ + 1)]
            a, a_end, b, b_end, differ = (np.concatenate(p) for p in zip(*sides))
            kept = (a < a_end) & (b < b_end) & (differ <= budget)
            stack.append((level + 1, *(p[kept] for p in (a, a_end, b, b_end, differ))))
    return home


def _dealt(prints: DataFrame, blocks: int, budget: int, count: int) -> DataFrame:
    """Each fingerprint once per choice of blocks: ``choice``, ``cell``, ``bucket``, ``code``."""
    choices = block_choices(blocks, budget)
    front = min(bits for bits, _ in choices)
    bucket_bits = min(front, max(0, (count // BUCKET).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("fingerprint")
            codes = given.to_numpy().view(np.uint64)
            for number, (bits, order) in enumerate(choices):
                code = reordered(codes, order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(code), number, np.int32)),
                     pa.array(signed(code >> np.uint64(64 - bits))),
                     pa.array(signed(code >> np.uint64(64 - bucket_bits)) if bucket_bits
                              else np.zeros(len(code), np.int64)),
                     pa.array(signed(code)), given],
                    names=["choice", "cell", "bucket", "code", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(
        deal, "choice int, cell long, bucket long, code long, fingerprint long")


def _bucket_links(cells: DataFrame, blocks: int, budget: int) -> DataFrame:
    fronts = [bits for bits, _ in block_choices(blocks, budget)]

    def link(table: pa.Table) -> pa.Table:
        codes = table.column("code").to_numpy().view(np.uint64)
        order = np.argsort(codes)
        prints = table.column("fingerprint").to_numpy()[order]
        home = trie_components(codes[order], fronts[table.column("choice")[0].as_py()], budget)
        moved = np.flatnonzero(home != np.arange(len(home)))
        return pa.table({"a": prints[moved], "b": prints[home[moved]]})

    return cells.groupBy("choice", "bucket").applyInArrow(link, "a long, b long")


def fingerprint_links(prints: DataFrame, budget: int = BUDGET, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints as far as their distance does."""
    count = prints.count()
    bits = {blocks: 64 * (blocks - budget) // blocks for blocks in BLOCKS if blocks > budget}
    coarse = [b for b in bits if count >> bits[b] > CELL]
    links, left = None, prints
    for blocks in [b for b in bits if b not in coarse] or [max(bits)]:
        cells = staged(_dealt(left, blocks, budget, count), "trie-cells")
        crowded = staged(cells.groupBy("choice", "cell").count().where(F.col("count") > crowd)
                         .select("choice", "cell"), "crowded-cells")
        last = blocks == max(bits) or crowded.isEmpty()
        if not last:
            # each crowded cell has over `crowd` rows, so there are few of them
            left = staged(cells.join(F.broadcast(crowded), ["choice", "cell"], "left_semi")
                          .select("fingerprint").distinct(), "crowded")
            cells = cells.join(F.broadcast(crowded), ["choice", "cell"], "left_anti")
        found = staged(_bucket_links(cells, blocks, budget), "trie-links")
        links = found if links is None else links.union(found)
        if last:
            return links


def close_components(documents: DataFrame, width: int = WIDTH, budget: int = BUDGET,
                     seed: int = SEED) -> DataFrame:
    """The component of each document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``fingerprint`` has 16 hexadecimal digits, and ``component_id`` is the smallest ``doc_id`` that
    links reach. Null, empty and blank texts have fingerprint zero and link like any other. Repeated
    rows are each returned; a row without ``doc_id`` takes its component from the others, and has
    none if there are none. An empty table gives no rows. Other columns are not read.
    """
    prints = staged(fingerprints(documents, width, seed), "fingerprints")
    heads = staged(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct")
    linked = staged(components(fingerprint_links(heads, budget)), "linked")
    members = heads.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "copies", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    homes = staged(members.join(smallest, "component")
                   .select("fingerprint", "copies", "component_id"), "homes")

    # a fingerprint of more than a thousandth of all documents is one of less than a thousand
    often = F.col("copies") > prints.count() // 1000
    hot = F.broadcast(homes.where(often).select("fingerprint", "component_id"))
    rest = homes.where(~often).select("fingerprint", "component_id")
    found = (prints.join(hot, "fingerprint")
             .union(prints.join(hot, "fingerprint", "left_anti").join(rest, "fingerprint")))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def link_by_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of the folder's documents with close fingerprints."""
    return close_components(read_table(spark, sf_dir, "documents"))
