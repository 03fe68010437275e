"""Clusters embeddings around centroids, exactly and reproducibly, with integer arithmetic.

Vectors become integers, so distances and means are exact and do not depend on how rows are
dealt over tasks. The nearest of k centroids is found by a tournament: for each pair of
centroids the plane half-way between them is known beforehand, and the side on which a vector
lies eliminates one of the two. k - 1 such sign tests leave the nearest; a vector on the plane
stays with the smaller number. Only the winner's distance is computed.

Tasks return one sum per cluster, never vectors, so the driver holds k centroids at any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
LENGTH = 64
SCALE = 256
SEED = 2

# Integers below this keep every product and sum of a test inside 64 bits.
LARGEST = 1 << 27
LARGEST_LONG = (1 << 63) - 1
ROWS_AT_ONCE = 2048


class Bisectors:
    """The planes half-way between all pairs of centroids (rows of integers).

    For i < j, ``normals[i, j] @ v > thresholds[i, j]`` holds exactly when v is nearer to j.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; the smallest one of several."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, challenger])
            winner[side > self.thresholds[winner, challenger]] = challenger
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def integer_rows(embeddings: pa.Array, length: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row per vector."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, length)


def _blocks(batch: pa.RecordBatch, length: int, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield start, integer_rows(batch.column("embedding").slice(start, ROWS_AT_ONCE), length, scale)


def _cluster_sums(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, length: int, scale: int
) -> Iterator[pa.RecordBatch]:
    planes = Bisectors(centroids)
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros((len(centroids), length), np.int64)
    for batch in batches:
        for _, vectors in _blocks(batch, length, scale):
            winner = planes.nearest(vectors)
            counts += np.bincount(winner, minlength=len(centroids))
            np.add.at(sums, winner, vectors)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict(
        {"cluster": pa.array(used, pa.int32()), "n": counts[used], "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))}
    )


def _assignments(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, length: int, scale: int
) -> Iterator[pa.RecordBatch]:
    planes = Bisectors(centroids)
    for batch in batches:
        for start, vectors in _blocks(batch, length, scale):
            winner = planes.nearest(vectors)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").slice(start, len(vectors)),
                    "cluster": pa.array(winner, pa.int32()),
                    "distance": planes.distances(vectors, winner),
                }
            )


def usable_vectors(vectors: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """``(vec_id, embedding)`` of vectors with ``length`` components that are all numbers in range."""
    in_range = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float(LARGEST // scale)))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where((F.size("embedding") == length) & in_range)


def first_centroids(usable: DataFrame, clusters: int, length: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = usable.orderBy(drawn, "embedding").limit(clusters).select("embedding").collect()
    embeddings = pa.array([r.embedding for r in rows], pa.list_(pa.float64()))
    return integer_rows(embeddings, length, scale)


def moved_centroids(usable: DataFrame, centroids: np.ndarray, length: int, scale: int) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it, if any."""
    sums = usable.mapInArrow(
        partial(_cluster_sums, centroids=centroids, length=length, scale=scale),
        "cluster int, n long, sums array<long>",
    )
    exact = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    means = (
        sums.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(exact, F.sum("n").alias("n"))
    )
    moved = centroids.copy()
    for row in means.collect():
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    length: int = LENGTH,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per usable vector.

    Distances are squared and in units of ``1 / scale``. Rows whose embedding is null, has another
    length, or holds a null, non-finite or huge component (2^27 / scale or more) are left out.
    Repeated rows and rows without an id are clustered like others. With fewer vectors than
    clusters, each starts a centroid; an empty table gives an empty one. A sum of distances that
    exceeds a long is null.
    """
    usable = usable_vectors(vectors, length, scale)
    centroids = first_centroids(usable, clusters, length, scale, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(usable, centroids, length, scale)
    assigned = usable.mapInArrow(
        partial(_assignments, centroids=centroids, length=length, scale=scale),
        "vec_id long, cluster int, distance long",
    )
    exact = F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")
    totals = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(exact).collect()}

    def as_long(total: int) -> int | None:
        return total if total <= LARGEST_LONG else None

    described = vectors.sparkSession.createDataFrame(
        [
            (
                number,
                as_long(total),
                as_long(sum(totals.values())),
                hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest(),
            )
            for number, total in totals.items()
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per cluster.
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
