"""Sharding by a k-d tree over document metadata.

The corpus is halved again and again: at each node along the metadata dimension in which its
documents spread widest, at the median by bytes, until there are as many leaves as shards of the
target size. Shards are then equal in bytes and close in source, language, length and age.

Equal texts form one group and go to one shard. Heavy groups are spread over the shards first, the
largest to the emptiest shard, and the tree then fills each shard up with the light ones. Only a
group of more than half a shard, or one that no shard has room for, is dealt out in small parts.
Medians come from histograms that Spark sums
up, each finer than the last around the median; the driver sees those and
the sizes of heavy groups, and no documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import numbered, read_table, staged

SHARDS = 8
LARGEST_GROUP = 0.5  # of a shard; larger groups are dealt out
PART = 0.01  # of a shard: parts of such groups, and groups that count as heavy
TOLERANCE = 0.0005
HISTOGRAM_ROWS = 1 << 16
DIMENSIONS = ("source", "lang", "length", "age")
_SCALE = 1 << 30
_TEXT = ["_hash", "size", "text_crc32"]


def _category(name: str) -> Column:
    """A place for each value, so that rows of one value stay together."""
    return F.pmod(F.xxhash64(F.lit(name), F.col(name)), F.lit(_SCALE))


def _settled(groups: DataFrame, shards: int) -> tuple[DataFrame, list[float], float]:
    """Heavy groups with their shard, the bytes free in each shard, and the bytes of a shard.

    There are at most ``shards / PART`` heavy groups. Single documents cannot be dealt out and are
    settled even where they do not fit.
    """
    shard = (groups.agg(F.sum("_bytes")).first()[0] or 0) / shards
    heavy = (groups.where((F.col("_bytes") > PART * shard)
                          & ((F.col("_bytes") <= LARGEST_GROUP * shard) | (F.col("_rows") == 1)))
             .select(*_TEXT, "_bytes", "_rows").collect())
    loads = [(0, i) for i in range(shards)]
    homes = []
    for g in sorted(heavy, key=lambda g: (-g["_bytes"], g["_hash"])):
        load, i = loads[0]
        if load + g["_bytes"] <= shard or g["_rows"] == 1:
            heapq.heapreplace(loads, (load + g["_bytes"], i))
            homes.append((*[g[c] for c in _TEXT], [i]))
    free = [max(0.0, shard - load) for load, _ in sorted(loads, key=lambda x: x[1])]
    return groups.sparkSession.createDataFrame(
        homes, "_hash long, size long, text_crc32 long, _homes array<int>"), free, shard


def _placed(groups: DataFrame, shard: float) -> DataFrame:
    """Parts of groups with their place in each dimension.

    A place is a whole number below ``_SCALE`` followed by a hash that settles ties.
    """
    ends = groups.agg(F.min("size"), F.max("size"), F.min("_age"), F.max("_age")).first()
    share = F.col("_bytes") / F.lit(max(shard, 1.0))

    def scaled(column: str, low: int | None, high: int | None) -> Column:
        low = low or 0
        width = float(max((high or 0) - low, 1))
        return F.coalesce(F.floor((F.col(column) - low) / width * (_SCALE - 1)), F.lit(0))

    places = {"source": F.col("_source"), "lang": F.col("_lang"),
              "length": scaled("size", *ends[:2]), "age": scaled("_age", *ends[2:])}
    parts = F.when(share > PART, F.ceil(share / PART)).otherwise(1).cast("int")
    tie = F.pmod(F.xxhash64(*_TEXT, "_part"), F.lit(_SCALE))
    return (groups.withColumn("_parts", parts)
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .select(*_TEXT, "_part", (F.col("_bytes") / F.col("_parts")).alias("_bytes"),
                    *[(places[d] * _SCALE + tie).cast("long").alias(d) for d in DIMENSIONS]))


def _medians(nodes: DataFrame, leaves: dict[int, list[float]]) -> dict[int, tuple[str, int]]:
    """For each node in ``leaves``, its widest dimension and the first place of its right half.

    ``leaves`` has the bytes free in each of a node's leaves. The left half gets half of the leaves,
    rounded down, and bytes in proportion to what is free in them.
    """
    ends = nodes.where(F.col("_node").isin(list(leaves))).groupBy("_node").agg(
        F.sum("_bytes").alias("_bytes"),
        *[f(d).alias(f"{name}_{d}") for d in DIMENSIONS
          for name, f in (("low", F.min), ("high", F.max))]).collect()
    found: dict[int, tuple[str, int]] = {}
    open_: dict[int, dict] = {}
    for r in ends:
        d = max(DIMENSIONS, key=lambda d: r[f"high_{d}"] - r[f"low_{d}"])
        free = leaves[r["_node"]]
        open_[r["_node"]] = {"by": d, "low": r[f"low_{d}"], "high": r[f"high_{d}"] + 1,
                             "left": r["_bytes"] * sum(free[:len(free) // 2]) / max(sum(free), 1.0),
                             "fine": r["_bytes"] * TOLERANCE}
    while open_:
        bins = max(4, HISTOGRAM_ROWS // len(open_))
        for s in open_.values():
            s["width"] = -(-(s["high"] - s["low"]) // bins)
        spans = nodes.sparkSession.createDataFrame(
            [(n, s["by"], s["low"], s["high"], s["width"]) for n, s in open_.items()],
            "_node long, _by string, _low long, _high long, _width long")
        place = F.coalesce(*[F.when(F.col("_by") == d, F.col(d)) for d in DIMENSIONS])
        histogram: dict[int, list] = {n: [] for n in open_}
        for n, b, total in (
                nodes.join(F.broadcast(spans), "_node").withColumn("_place", place)
                .where((F.col("_place") >= F.col("_low")) & (F.col("_place") < F.col("_high")))
                .withColumn("_bin", F.floor((F.col("_place") - F.col("_low")) / F.col("_width")))
                .groupBy("_node", "_bin").agg(F.sum("_bytes")).collect()):
            histogram[n].append((b, total))
        for n, rows in histogram.items():
            s = open_[n]
            for b, total in sorted(rows):
                if total <= s["left"]:
                    s["left"] -= total
                    continue
                start = s["low"] + b * s["width"]
                if s["width"] == 1 or total <= s["fine"]:
                    found[n] = (s["by"], start + s["width"] * (s["left"] > total / 2))
                else:
                    s["low"], s["high"] = start, min(start + s["width"], s["high"])
                break
            else:
                found[n] = (s["by"], s["high"])
        open_ = {n: s for n, s in open_.items() if n not in found}
    return found


def shard(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's documents from 0. Null metadata
    counts as one value. Repeated rows are dealt like any others. An empty table gives no rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = staged(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"),
        _category("source").alias("_source"), _category("lang").alias("_lang")), "shard-rows")
    groups = rows.groupBy(*_TEXT).agg(
        F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"), F.min("_source").alias("_source"),
        F.min("_lang").alias("_lang"), F.min("doc_id").alias("_age"))
    groups = staged(groups, "shard-groups")
    settled, free, target = _settled(groups, shards)
    light = groups.join(F.broadcast(settled), _TEXT, "left_anti")
    nodes = staged(_placed(light, target), "shard-parts").withColumn("_node", F.lit(1).cast("long"))
    leaves = {1: free}
    while any(len(f) > 1 for f in leaves.values()):
        cuts = _medians(nodes, {k: f for k, f in leaves.items() if len(f) > 1})
        table = nodes.sparkSession.createDataFrame(
            [(k, by, at) for k, (by, at) in cuts.items()],
            "_node long, _by string, _at long")
        place = F.coalesce(*[F.when(F.col("_by") == d, F.col(d)) for d in DIMENSIONS])
        right = F.coalesce((place >= F.col("_at")).cast("long"), F.lit(0))
        nodes = (nodes.join(F.broadcast(table), "_node", "left")
                 .withColumn("_node", F.col("_node") * 2 + right).drop("_by", "_at"))
        leaves = {2 * k + side: part for k, f in leaves.items()
                  for side, part in ((0, f[:len(f) // 2] or f), (1, f[len(f) // 2:]))
                  if len(f) > 1 or side == 0}
    names = nodes.sparkSession.createDataFrame(
        [(k, i) for i, k in enumerate(sorted(leaves))], "_node long, shard int")
    homes = staged(nodes.join(F.broadcast(names), "_node").groupBy(*_TEXT).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_part", "shard"))),
                    lambda x: x["shard"]).alias("_homes")).unionByName(settled), "shard-homes")
    part = F.pmod(F.xxhash64("doc_id"), F.size("_homes")).cast("int")
    dealt = rows.join(homes, _TEXT).select("doc_id", "size", "text_crc32",
                                           F.get("_homes", part).alias("shard"))
    return numbered(staged(dealt, "shard-dealt"), ["shard"], ["doc_id"], "slot")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the folder in eight shards of nearly equal bytes."""
    return shard(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
