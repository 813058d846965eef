"""Exact Jaccard self-join of documents on word shingles, by signature trees.

Two documents link if the Jaccard similarity of their sets of 5-word shingles is 0.8 or more.
Links are followed to connected components; no list of all pairs is ever made.

1. Documents with equal sets collapse into one.
2. Shingles are ordered by rarity. If two sets link, they share one of their rarest shingles, so
   only documents that do, and are of similar size, can link. These form blocks. To save counting
   all shingles, rarity is worked out for the ``PREFIX`` per cent of each set with the smallest
   hashes; two linked sets overlap there too (see :func:`rare_shared`). The larger that share, the
   fewer documents meet that merely have a passage in common.
3. Within a small block, a signature tree holds at each node the OR of its documents' shingle
   bitmaps and the range of their sizes. Two nodes are compared only if the most that their
   documents could share is enough for a link, and only while their documents are not yet all
   connected.
4. In a large block, documents are described by their differences from what most of the block
   have. Documents with few differences link to the one that has fewest. All others that link must
   share some of their differences, so the block is divided into cells by the rarest of these, and
   cells that are still large are divided again. A cell has at most half of the documents of the
   one it comes from, and edited copies of one text soon have nothing in common but that text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.llm.common import (
    broadcast_if_small, join_ids, list_array, read_table, shingle_set, signed, staged, texts)
from keyshift.session import sql_conf

WIDTH = 5
PERCENT = 80
PREFIX = 40  # per cent of a set
CELL = 48
LEAF = 4
SALTS = 64
LEAST_FILES = 8
EDGES_PER_FILE = 200_000
BROADCAST_WORDS = 2_000_000  # of 8 bytes
BROADCAST_IDS = 100_000  # of about 100 bytes, as a hash table
# Stored tables of ids take many times their size in a hash table, which the driver builds
SMALL_TABLES = {"spark.sql.autoBroadcastJoinThreshold": str(1 << 20)}


def shingle_sketches(documents: DataFrame, width: int = WIDTH,
                     percent: int = PERCENT, prefix: int = PREFIX) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and its smallest hashes, ``low``.

    ``low`` always has more hashes than a linked set may lack.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, low = [], [], []
            for text in texts(batch):
                s = shingle_set(text, width)
                n = len(s)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(s.tobytes()) if n else None)
                low.append(signed(s[:max(n * (100 - percent) // 100 + 1, -(-prefix * n // 100))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), list_array(low, pa.int64())],
                names=["doc_id", "n_shingles", "digest", "low"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, low array<long>")


def size_bands(size: str, percent: int) -> Column:
    """One row for each of two bands of set sizes; sets of sizes that can link share a band."""
    band = F.floor(F.log(size) / (math.log(100 / percent) * (1 + 1e-9)))
    return F.explode(F.array(band, band + 1))


def rare_shared(sketches: DataFrame, percent: int = PERCENT, prefix: int = PREFIX) -> DataFrame:
    """Shingles through which documents may link: ``doc_id``, ``n_shingles``, ``shingle``.

    Of a set's ``n`` shingles, a linked set lacks at most ``n * (1 - s)``, where ``s`` is the
    similarity. Of two linked sets, take the one whose low part ends first: its low part shares at
    least ``n * (prefix - (1 - s))`` shingles with the other's, and ``n`` is at least ``s`` times
    the other's size. With that least overlap ``o``, two low parts in order of rarity must meet
    before their last ``o - 1`` shingles. Shingles of a single document come first in that order
    and meet nothing, so only the others are listed.
    """
    shingles = sketches.select("doc_id", "n_shingles", F.explode("low").alias("shingle"))
    counts = staged(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("_in"))
                    .where(F.col("_in") > 1), "shared-shingles")
    least = F.greatest(F.lit(1), F.ceil(
        F.col("n_shingles") * ((prefix - (100 - percent)) * percent) / 10000 - 1e-9))
    by_rarity = Window.partitionBy("doc_id").orderBy("_in", "shingle")
    return (shingles.join(counts, "shingle")
            .withColumn("_rank", F.row_number().over(by_rarity))
            .withColumn("_shared", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
            .where(F.col("_rank") <= F.col("_shared") - least + 1)
            .select("doc_id", "n_shingles", "shingle"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list (``a``, ``b``): ``node`` and ``component``.

    Each node is linked to the smallest node known near it, first among larger neighbours, then
    among smaller ones, until all nodes hang on their component's smallest (which has a row of its
    own). The number of passes grows with the logarithm of the longest path. Each pass stores a few
    short tables, in as many files as the edges are worth, not one for each shuffle partition.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    files = max(LEAST_FILES, edges.count() // EDGES_PER_FILE)

    def kept(df: DataFrame, label: str) -> DataFrame:
        return staged(df.coalesce(files), label)

    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = kept(both.groupBy("a").agg(F.min("b").alias("_m"))
                     .select("a", F.least("a", "_m").alias("m")), "least")
        large = kept(both.join(least, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large")
        least = kept(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                              F.col("m").alias("b"))
        edges = kept(small.union(least).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
                          ).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


class SignatureTree:
    """Documents of one cell in a binary tree of OR-ed bitmaps and size ranges.

    A document is given by its number of shingles and by its differences from a set that is the
    same for the whole cell (from the empty set: all its shingles). Differences of two documents
    that are not common to both are what the documents themselves differ in. Those known to be a
    single document's are only counted, in ``alone``. Bitmaps have one bit
    for each difference that two or more of the documents have, so their common bits are counted
    exactly.
    """

    def __init__(self, diffs: list[np.ndarray], alone: np.ndarray, sizes: np.ndarray,
                 percent: int = PERCENT):
        self.sizes, self.percent = sizes, percent
        self.lengths = np.array([len(d) for d in diffs])
        self.excess = (100 + percent) * (self.lengths + alone) - (100 - percent) * sizes
        owner = np.repeat(np.arange(len(diffs)), self.lengths)
        _, which, counts = np.unique(np.concatenate(diffs), return_inverse=True,
                                     return_counts=True)
        bit = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[which]
        words = int(max(bit.max(initial=-1), 0)) // 64 + 1
        self.bitmaps = np.zeros((len(diffs), words), np.uint64)
        kept = bit >= 0
        np.bitwise_or.at(self.bitmaps, (owner[kept], bit[kept] // 64),
                         np.uint64(1) << (bit[kept] % 64).astype(np.uint64))
        # neighbours in this order tend to share differences: their lists begin alike
        order = sorted(range(len(diffs)), key=lambda i: (int(diffs[i].min()), len(diffs[i])))
        self.root = self._node(np.array(order))

    def _node(self, members: np.ndarray) -> tuple:
        children = ()
        if len(members) > LEAF:
            middle = len(members) // 2
            children = (self._node(members[:middle]), self._node(members[middle:]))
        sizes = self.sizes[members]
        return (members, np.bitwise_or.reduce(self.bitmaps[members]), int(sizes.min()),
                int(sizes.max()), children, int(self.excess[members].min()),
                int(self.lengths[members].max()))

    def links(self, groups: list[int]) -> list[tuple[int, int]]:
        """Links that connect the documents' ``groups`` as far as similarity does."""
        parent = {g: g for g in groups}
        found = []

        def top(i: int) -> int:
            g = groups[i]
            while parent[g] != g:
                parent[g] = parent[parent[g]]
                g = parent[g]
            return g

        def may_link(x: tuple, y: tuple) -> bool:
            if 100 * x[3] < self.percent * y[2] or 100 * y[3] < self.percent * x[2]:
                return False
            most = min(int(np.bitwise_count(x[1] & y[1]).sum()), x[6], y[6])
            return x[5] + y[5] <= 2 * (100 + self.percent) * most

        pairs = [(self.root, self.root)]
        while pairs:
            x, y = pairs.pop()
            if not may_link(x, y) or len({top(i) for i in (*x[0], *y[0])}) == 1:
                continue
            if x is y and x[4]:
                pairs += [(x[4][0], x[4][1]), (x[4][0], x[4][0]), (x[4][1], x[4][1])]
            elif x[4] or y[4]:
                big, other = (x, y) if len(x[0]) >= len(y[0]) and x[4] or not y[4] else (y, x)
                pairs += [(child, other) for child in big[4]]
            else:
                for i in x[0]:
                    for j in y[0]:
                        if i != j and top(i) != top(j):
                            both = int(np.bitwise_count(self.bitmaps[i] & self.bitmaps[j]).sum())
                            if (self.excess[i] + self.excess[j]
                                    <= 2 * (100 + self.percent) * both):
                                found.append((i, j))
                                parent[top(i)] = top(j)
        return found


def _cell_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links within each ``cell`` of documents (``doc_id``, ``home``, ``n``, ``alone``, ``diff``)."""
    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        found = []
        if len(ids) > 1:
            lists = table.column("diff").combine_chunks()
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            tree = SignatureTree([flat[a:b] for a, b in zip(ends[:-1], ends[1:])],
                                 table.column("alone").to_numpy(), table.column("n").to_numpy(),
                                 percent)
            found = tree.links(table.column("home").to_pylist())
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[j] for _, j in found], pa.int64())})

    return cells.groupBy("cell").applyInArrow(link, "a long, b long")


def _with_sets(documents: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """``blocks`` with each document's whole shingle set."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("block"),
                 list_array((signed(shingle_set(t, width)) for t in texts(batch)), pa.int64())],
                names=["doc_id", "block", "shingles"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .transform(join_ids, blocks, ["doc_id"], BROADCAST_IDS).select("doc_id", "block", "text")
            .mapInArrow(shingle, "doc_id long, block long, shingles array<long>"))


def _beside(rows: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with one row per large ``cell``; a cell's rows are spread over many tasks."""
    words = F.lit(8) + (F.size("_centre") if "_centre" in cells.columns else F.lit(0))
    if (cells.agg(F.sum(words)).first()[0] or 0) <= BROADCAST_WORDS:
        return rows.join(F.broadcast(cells), "cell", how)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    spread = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", salt).join(spread, ["cell", "_salt"], how).drop("_salt")


def _recentred(rows: DataFrame, percent: int) -> DataFrame:
    """Documents of large cells with their differences from what most of their cell have.

    Adds ``excess``, which is so scaled that two documents link if their ``excess`` adds up to no
    more than ``2 * (100 + percent)`` for each difference they share.
    """
    common = (rows.select("cell", "_size", F.explode("diff").alias("_d"))
              .groupBy("cell", "_d").agg(F.count(F.lit(1)).alias("_in"), F.first("_size").alias("_of"))
              .where("2 * _in > _of").groupBy("cell").agg(F.collect_list("_d").alias("_centre")))
    return (_beside(rows, staged(common, "centres"), "left")
            .withColumn("diff", F.when(F.col("_centre").isNull(), F.col("diff")).otherwise(
                F.concat(F.array_except("diff", "_centre"), F.array_except("_centre", "diff"))))
            .withColumn("excess", (100 + percent) * (F.size("diff") + F.col("alone"))
                        - (100 - percent) * F.col("n"))
            .drop("_centre"))


def _may_meet(met: DataFrame, percent: int) -> DataFrame:
    """Documents that may link to another one with which ``_d`` is the rarest difference they share.

    Such a partner has none of a document's rarer differences, nor those it has ``alone``. With
    these, ``lacks``, the two link only if ``lacks`` of both adds up to no more than linked sets
    may differ in, and if neither has more differences than the other can share. All three are
    scaled like ``excess``: a sum over zero rules a link out. So each document is held against the
    least value in its list, one near the middle only against documents that are not.
    """
    lists = ["cell", "_d", "_band"]
    met = (met.withColumn("lacks", (100 + percent) * (F.col("alone") + F.col("_rank") - 1)
                          - (100 - percent) * F.col("n"))
           .withColumn("spare", 2 * F.col("lacks") - F.col("excess")))
    pairs = [("lacks", "lacks"), ("spare", "excess"), ("excess", "spare")]
    least = met.groupBy(*lists).agg(
        *[F.min(c).alias(f"_{c}") for c, _ in pairs],
        *[F.min(F.when(~F.col("near"), F.col(c))).alias(f"_far_{c}") for c, _ in pairs])
    for mine, other in pairs:
        bound = F.when(F.col("near"), F.col(f"_far_{other}")).otherwise(F.col(f"_{other}"))
        fits = F.col(mine) + bound <= 0
        possible = fits if mine == "lacks" else possible & fits
    return met.join(least, lists).where(possible).select(*lists, "doc_id", "home")


def _narrower_cells(rows: DataFrame, percent: int) -> DataFrame:
    """Cells of documents that share a difference and are not known to be connected.

    Documents that link, and are not both near the middle, share at least ``_least`` differences,
    so they meet in one of the rarest. There, a document stays only if it may link to another one
    (see :func:`_may_meet`). Cells of the same documents are kept once. Differences that no other
    document of the cell has are no longer carried, only counted.
    """
    partner = F.when(F.col("near"), 1 - F.col("_least_excess")).otherwise(F.col("_least_excess"))
    least = F.greatest(
        F.lit(1), F.ceil((F.col("excess") + partner) / (2 * (100 + percent)) - 1e-9),
        F.ceil(F.size("diff") + F.col("alone") - F.col("n") * (100 - percent) / percent - 1e-9))
    each = rows.select("cell", "doc_id", least.alias("_least"), F.explode("diff").alias("_d"))
    counts = each.groupBy("cell", "_d").agg(F.count(F.lit(1)).alias("_in")).where("_in > 1")
    shared = staged(each.join(counts, ["cell", "_d"]), "shared-differences")
    slim = staged(
        rows.select("cell", "doc_id", "home", "near", "n", "excess",
                    (F.size("diff") + F.col("alone")).alias("_all"))
        .join(shared.groupBy("cell", "doc_id").agg(F.collect_list("_d").alias("diff")),
              ["cell", "doc_id"])
        .withColumn("alone", F.col("_all") - F.size("diff")).drop("_all"), "slim")
    of_one = Window.partitionBy("cell", "doc_id")
    met = staged(shared.withColumn("_rank", F.row_number().over(of_one.orderBy("_in", "_d")))
                 .withColumn("_shared", F.count(F.lit(1)).over(of_one))
                 .where("_rank <= _shared - _least + 1").select("cell", "_d", "doc_id", "_rank")
                 .join(slim.drop("diff"), ["cell", "doc_id"])
                 .withColumn("_band", size_bands("n", percent)), "met")
    met = staged(_may_meet(met, percent), "may-meet")
    lists = (met.groupBy("cell", "_d", "_band").agg(
        F.count(F.lit(1)).alias("_in"), F.min("home").alias("_a"), F.max("home").alias("_b"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("_who"))
        .where("_a < _b").groupBy("cell", "_in", "_who").agg(F.min(F.struct("_d", "_band")).alias("_l"))
        .select("cell", "_l.*"))
    return (met.join(lists, ["cell", "_d", "_band"]).select("cell", "doc_id", "_d", "_band")
            .join(slim, ["cell", "doc_id"])
            .select(F.xxhash64("cell", "_d", "_band").alias("cell"), "doc_id", "home", "n", "alone",
                    "diff"))


def block_links(sets: DataFrame, percent: int = PERCENT, cell: int = CELL) -> DataFrame:
    """Links (``a``, ``b``) that connect the documents of each block as far as similarity does."""
    rows = sets.select(F.col("block").alias("cell"), "doc_id", F.col("doc_id").alias("home"),
                       F.size("shingles").cast("long").alias("n"),
                       F.lit(0).cast("long").alias("alone"), F.col("shingles").alias("diff"))
    links = None
    while True:
        large = staged(rows.groupBy("cell").agg(F.count(F.lit(1)).alias("_size"))
                       .where(F.col("_size") > cell), "large-cells")
        found = staged(_cell_links(_beside(rows, large, "left_anti"), percent), "links")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links
        rows = staged(_recentred(_beside(rows, large), percent), "recentred")
        middle = staged(rows.groupBy("cell").agg(F.min(F.struct("excess", "doc_id")).alias("_m"))
                        .select("cell", F.col("_m.excess").alias("_least_excess"),
                                F.col("_m.doc_id").alias("_middle")), "middles")
        rows = _beside(rows, middle).withColumn("near", F.expr("excess + _least_excess <= 0"))
        links = links.union(rows.where("near AND doc_id <> _middle")
                            .select(F.col("doc_id").alias("a"), F.col("_middle").alias("b")))
        rows = staged(_narrower_cells(rows.withColumn(
            "home", F.when(F.col("near"), F.col("_middle")).otherwise(F.col("home"))), percent), "cells")


def similar_components(documents: DataFrame, width: int = WIDTH,
                       percent: int = PERCENT) -> DataFrame:
    """The component of each document: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Texts that are null, empty or
    without words have no shingles and stand alone, as do rows without a ``doc_id``. Rows that
    repeat a ``doc_id`` are each returned. Extra columns are not read.
    """
    with sql_conf(documents.sparkSession, SMALL_TABLES):
        sketches = staged(shingle_sketches(documents, width, percent), "sketches")
        known = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
        firsts = staged(known.groupBy("digest").agg(F.min("doc_id").alias("first")), "equal-sets")
        copies = staged(known.select("doc_id", "digest").join(firsts, "digest")
                        .where("doc_id <> first").select("doc_id", "digest"), "copies")
        one_each = join_ids(known, copies, ["doc_id", "digest"], BROADCAST_IDS, "left_anti")
        rare = staged(rare_shared(one_each, percent), "rare-shared")
        rare = rare.select("doc_id", "shingle", size_bands("n_shingles", percent).alias("_band"))
        heads = staged(rare.groupBy("shingle", "_band").agg(
            F.min("doc_id").alias("_head"), F.max("doc_id").alias("_last")).where("_head < _last")
            .drop("_last"), "heads")
        blocks = components(rare.join(heads, ["shingle", "_band"])
                            .select(F.col("doc_id").alias("a"), F.col("_head").alias("b")))
        sets = staged(_with_sets(documents, blocks.select(
            F.col("node").alias("doc_id"), F.col("component").alias("block")), width), "block-sets")
        linked = components(block_links(sets.dropDuplicates(["doc_id"]), percent))
        homes = staged(firsts.join(linked, F.col("first") == F.col("node"), "left").select(
            "digest", F.coalesce("component", "first").alias("_home")), "homes")
    homes = broadcast_if_small(homes, BROADCAST_IDS)
    return (sketches.select("doc_id", "n_shingles", "digest").join(homes, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("_home", "doc_id"))
                    .alias("component_id")))


def one_of_each(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``; all columns stay.

    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` all stay.
    """
    found = staged(similar_components(documents, width, percent), "components")
    gone = staged(found.where("component_id <> doc_id").select("doc_id").distinct(), "gone")
    kept = join_ids(documents, gone, ["doc_id"], BROADCAST_IDS, "left_anti")
    repeated = staged(found.where("doc_id = component_id").groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-equal documents in the folder."""
    return similar_components(read_table(spark, sf_dir, "documents"))
