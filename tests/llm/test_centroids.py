"""Centroid clustering against plain k-means on Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from eventide.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _plain(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    vectors = [(i, [math.floor(64 * x) for x in e]) for i, e, _ in rows
               if e is not None and len(e) == 64 and all(x is not None and math.isfinite(x) for x in e)]
    first = sorted(vectors, key=lambda v: _hash(f"1:{'' if v[0] is None else v[0]}"))[:k]
    middles = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middles)) for _, v in vectors]

    for _ in range(rounds):
        near = assign()
        for j in range(len(middles)):
            if own := [v for (_, v), (_, at) in zip(vectors, near) if at == j]:
                middles[j] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    inertia = {j: sum(d for d, at in near if at == j) for j in range(len(middles))}
    return [(i, j, d, inertia[j], sum(inertia.values()), _hash(",".join(map(str, middles[j]))))
            for (i, _), (d, j) in zip(vectors, near)]


def test_clusters_equal_plain_k_means(spark):
    rnd = random.Random(3)
    rows = [(i, [float(np.float32(rnd.gauss(i % 5, 0.7))) for _ in range(64)], 9) for i in range(300)]
    # Ties, repeats and vectors that can't be compared.
    rows += [rows[4], (None, [0.0] * 64, 9), (901, [0.0] * 64, 9), (902, None, 9), (903, [1.0] * 63, 9),
             (904, [1.0] * 63 + [None], 9), (905, [math.nan] * 64, 9), (906, [math.inf] * 64, 9), (907, [], 9)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = centroids.clustered(df, k=7, rounds=3).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_plain(rows, 7, 3), key=repr)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [1.0] * 64, 0), (2, [2.0] * 64, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, centroids.clustered(df).collect())) == sorted(_plain(rows, 16, 3))
    assert centroids.clustered(df.limit(0)).collect() == []


def test_search_keeps_the_first_of_equally_near_centroids():
    middles = np.zeros((3, 64), np.int64)
    middles[0], middles[1, 0], middles[2, 0] = 9, 2, -2
    turned = centroids.hadamard(middles)[:, centroids.COARSE_FIRST]
    best, distance = centroids.nearest(np.zeros((1, 64), np.int64), turned)
    assert (best[0], distance[0]) == (1, 4)
    assert (centroids.components_of(turned) == middles).all()
