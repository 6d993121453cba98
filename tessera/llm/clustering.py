"""K-means clustering of embeddings in exact integer arithmetic.

The nearest centroid of a vector is found by a tournament. The points as near
to one centroid as to another lie on a plane, their bisector; its normal and
threshold are integers, computed once for each pair of centroids. Which of two
centroids is nearer is the sign of one dot product, so a vector plays k - 1
such tests and measures a distance to the winner only. On the bisector itself
the smaller number wins. All sums are integers, so the result does not depend
on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged
from tessera.session import ship_package

#: Components are below this after scaling, so that all dot products fit 64 bits.
COMPONENT_LIMIT = 1 << 27
#: Vectors that play at once; their normals stay in the processor's cache.
ROW_BLOCK = 1024


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones the smallest."""
        best = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), ROW_BLOCK):
            block, leader = vectors[start:start + ROW_BLOCK], best[start:start + ROW_BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", block, self.normals[leader, rival])
                leader[side > self.thresholds[leader, rival]] = rival
        return best


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _cluster_sums(centroids: np.ndarray):
    """Per task and cluster: the number of vectors and the sum of each component."""
    planes, size = Bisectors(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 1 + size), np.int64)
        for batch in batches:
            vectors = _vectors(batch, size)
            cluster = planes.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                totals[present, 1:] += np.add.reduceat(vectors[order], starts, axis=0)
                totals[:, 0] += np.bincount(cluster, minlength=len(centroids))
        held = np.flatnonzero(totals[:, 0])
        names = ["cluster", "n", *(f"sum_{i}" for i in range(size))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held, *totals[held].T)], names)

    return add_up


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    names = ["n", *(f"sum_{i}" for i in range(centroids.shape[1]))]
    partial = vectors.mapInArrow(_cluster_sums(centroids), "cluster long, " + ", ".join(f"{c} long" for c in names))
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in names)).collect():  # one row per cluster
        moved[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return moved


def _assigned(centroids: np.ndarray):
    planes, size = Bisectors(centroids), centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch, size)
            cluster = planes.nearest(vectors)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


class Clustering(NamedTuple):
    vectors: DataFrame  # id, cluster and distance (squared) of each vector
    clusters: DataFrame  # cluster, centroid, size, inertia (sum of distances); one row per centroid


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster vectors of ``size`` components, each taken as ``floor(scale * x)``.

    The first centroids are the vectors whose seeded ids have the smallest
    hashes. Every round moves the centroids to the means of their vectors.
    Ids are integers. Vectors of another length, with a null or non-finite component, or with one too large for exact
    arithmetic are left out. Repeated rows count each. A null id
    hashes like an empty one. With fewer vectors than ``clusters``, each is a
    centroid; an empty table gives two empty ones.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = (F.size(vector_col) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < COMPONENT_LIMIT, F.lit(False)))
    vectors = staged(
        embeddings.where(usable).select(
            F.col(id_col).cast("long").alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")),
        "integer-vectors",
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)

    assigned = staged(vectors.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), "clustered-vectors")
    found = {row["cluster"]: row for row in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia")).collect()}
    summary = [
        (number, centroid, *((found[number]["size"], found[number]["inertia"]) if number in found else (0, 0)))
        for number, centroid in enumerate(centroids.tolist())
    ]
    table = spark.createDataFrame(summary, "cluster int, centroid array<long>, size long, inertia long")
    return Clustering(assigned.withColumnRenamed("id", id_col), table)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of the whole clustering."""
    vectors, clusters = cluster_vectors(read_table(spark, tables, "embeddings"))
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"),
    )
    total = clusters.agg(F.coalesce(F.sum("inertia"), F.lit(0)).alias("inertia")).scalar()
    return vectors.join(F.broadcast(described), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256")
