"""Clusters equal those of a plain k-means over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from trialworks.llm.centroids import Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, distance string"


def plain_clusters(rows: dict[int, list[float]], clusters: int, rounds: int, scale: int, seed: int) -> dict[int, tuple]:
    points = {i: [math.floor(scale * x) for x in v] for i, v in rows.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [
            [sum(column) // len(group) for column in zip(*group)] if group else old
            for group, old in zip(members, centroids)
        ]
    found = {i: nearest(p) for i, p in points.items()}
    inertia = sum(d for d, _ in found.values())
    return {
        i: (n, d, sum(e for e, m in found.values() if m == n), inertia,
            hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in found.items()
    }


def test_tournament_finds_the_nearest_and_the_smallest_of_equal_ones():
    generator = np.random.default_rng(5)
    centroids = generator.integers(-3, 4, (9, 2))
    centroids[7] = centroids[2]
    vectors = generator.integers(-4, 5, (400, 2))
    all_distances = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert (Bisectors(centroids).nearest(vectors) == all_distances.argmin(axis=1)).all()


def test_clusters_equal_a_plain_k_means(spark):
    draw = random.Random(3)
    # Few distinct values, so that vectors repeat and lie half-way between centroids.
    rows = {i: [float(draw.choice([-0.5, -0.25, 0.0, 0.5])) for _ in range(3)] for i in range(150)}
    rows[150] = rows[0]
    odd = [
        (900, None), (901, [0.5, 0.5]), (902, [0.5, None, 0.5]), (903, [0.5, float("nan"), 0.5]),
        (904, [0.5, float("inf"), 0.5]), (905, [1e30, 0.5, 0.5]), (906, []),
    ]
    given = spark.createDataFrame([(i, v, 1, 7, "x") for i, v in [*rows.items(), *odd]], SCHEMA).repartition(5)
    found = cluster_vectors(given, clusters=7, rounds=4, length=3, scale=4, seed=2)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == plain_clusters(rows, clusters=7, rounds=4, scale=4, seed=2)


def test_few_repeated_nameless_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5], 1, 1, ""), (1, [0.5, 0.5], 1, 1, ""), (None, [9.0, 9.0], None, 1, "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=5, length=2).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in found) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
