"""Clustering of vectors, against plain distances over made-up vectors with odd rows."""

import hashlib

import numpy as np
import pytest

from tessera.llm.clustering import Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string, vector int"


def _brute(vectors, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(),
                                                   vectors[i].tolist()))
    centroids = vectors[order[:k]]

    def nearest():
        d = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        own, _ = nearest()
        centroids = np.array([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return (*nearest(), centroids)


@pytest.mark.parametrize("k", [1, 2, 7, 60])
def test_clusters_equal_plain_distances(spark, k):
    draw = np.random.default_rng(k)
    # Few distinct values, so that many vectors lie between centroids or repeat.
    ids = [None, *range(1, 50), 7, 7]
    vectors = draw.integers(-2, 3, (len(ids), 4)) / 4
    vectors[-1] = vectors[-2]
    unusable = [(90, None), (91, []), (92, [1.0] * 3), (93, [1.0, None, 0.0, 0.0]), (94, [float("nan")] * 4), (95, [float("inf")] * 4), (96, [3e30] * 4)]
    rows = [(i, v, 9, "x", 9) for i, v in [*zip(ids, vectors.tolist()), *unusable]]
    assigned, clusters = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=k, rounds=3, size=4)
    own, distance, centroids = _brute((vectors * 256).astype(int), ids, k, 3)
    order = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(tuple, assigned.collect()), key=order) == sorted(zip(ids, own, distance), key=order)
    found = {r["cluster"]: (r["centroid"], r["size"], r["inertia"]) for r in clusters.collect()}
    assert found == {c: (centroids[c].tolist(), (own == c).sum(), distance[own == c].sum()) for c in range(len(centroids))}


def test_no_vectors_give_no_clusters(spark):
    assigned, clusters = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert assigned.count() == clusters.count() == 0


def test_the_smaller_number_wins_on_a_bisector():
    planes = Bisectors(np.array([[4, 0], [-4, 0], [0, 4], [4, 0]]))
    assert planes.nearest(np.array([[0, 0], [1, 0], [-1, 0], [-4, 4], [1, 1]])).tolist() == [0, 0, 1, 1, 0]
