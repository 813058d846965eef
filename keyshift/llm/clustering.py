"""Exact k-means over integer vectors; the nearest centroid is found by a bisector tournament.

Between two centroids ``a`` and ``b`` lies a flat boundary: a vector ``x`` is nearer to ``b`` if
``2(b - a) . x > |b|^2 - |a|^2``. These normals and thresholds are worked out once for all pairs of
centroids. Each vector then plays ``k - 1`` such sign tests, the winner so far against the next
centroid. A tie is won by the smaller number, and all arithmetic is on integers, so results do
not depend on how the rows are dealt over tasks.

Tasks return sums per cluster, never vectors. The driver sees one centroid per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import list_array, read_table, staged

DIMENSION = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
LARGEST = 1 << 27  # components below this keep every distance within 63 bits


def usable_vectors(embeddings: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with ``dimension`` finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                              vector.alias("embedding"))
            .where((F.size("embedding") == dimension) & finite))


def integer_rows(values: np.ndarray, dimension: int, scale: int = SCALE) -> np.ndarray:
    """Components as ``floor(scale * x)``, one row per vector."""
    scaled = np.floor(values * scale)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise OverflowError("an embedding is too large for exact distances; use a smaller scale")
    return scaled.astype(np.int64).reshape(-1, dimension)


class Bisectors:
    """Normals and thresholds of the boundaries between all pairs of centroids.

    They take ``k * k`` vectors of memory, 512 kB for 16 centroids of dimension 256.
    """

    def __init__(self, centroids: np.ndarray):
        squares = (centroids ** 2).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Squared distance of each vector from the centroid of the given number."""
        return ((vectors - self.centroids[numbers]) ** 2).sum(1)


def _batch_vectors(batch: pa.RecordBatch, dimension: int, scale: int) -> np.ndarray:
    return integer_rows(batch.column("embedding").flatten().to_numpy(), dimension, scale)


def first_centroids(vectors: DataFrame, clusters: int, scale: int, seed: int) -> np.ndarray:
    """The vectors that come first in the order of a hash of ``seed`` and ``vec_id``."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).collect()
    return np.array([integer_rows(np.array(r.embedding), len(r.embedding), scale)[0]
                     for r in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    bisectors, dimension = Bisectors(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _batch_vectors(batch, dimension, scale)
            numbers = bisectors.nearest(rows)
            np.add.at(sums, numbers, rows)
            counts += np.bincount(numbers, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array(counts[used]),
             list_array((sums[i] for i in used), pa.int64())],
            names=["cluster", "vectors", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, vectors long, sums array<long>")
    totals = (parts.select("cluster", "vectors", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at")
              .agg(F.sum("vectors").alias("vectors"),
                   F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect())
    moved = centroids.copy()
    for r in totals:
        moved[r.cluster, r.at] = int(r.total) // r.vectors
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimension: int = DIMENSION, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Cluster every usable vector of ``embeddings`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, from the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the centroid's components, joined by commas.

    Vectors of another length, with a null or non-finite component, or null are left out. Repeated
    rows count as often as they occur. A row without ``vec_id`` is clustered, but starts a cluster
    only if too few others can. With fewer vectors than ``clusters`` there are as many clusters as
    vectors; an empty table gives no rows. Other columns are not read.
    """
    vectors = usable_vectors(embeddings, dimension)
    centroids = first_centroids(vectors, clusters, scale, seed).reshape(-1, dimension)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids, scale)
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _batch_vectors(batch, dimension, scale)
            numbers = bisectors.nearest(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(numbers, pa.int32()),
                 pa.array(bisectors.distances(rows, numbers), pa.int64())],
                names=["vec_id", "cluster", "distance"])

    assigned = staged(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"),
                      "assigned")
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
               for c in centroids.tolist()]
    facts = assigned.sparkSession.createDataFrame(
        [(n, inertia[n], sum(inertia.values()), digests[n]) for n in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding of the folder with its cluster."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
