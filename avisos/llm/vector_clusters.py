"""Clusters of vectors around centroids, found by the threshold algorithm.

For every dimension the centroids are listed by their value there. To find the
centroid nearest to a vector, each list is walked outward from the vector's own
value, one entry of every list at a time. A centroid met for the first time gets
its exact distance. One not met yet is, in every dimension, at least as far away
as the entry met last, so the sum of these squared steps bounds its distance from
below. The walk ends when this bound is above the best exact distance, not merely
equal to it: of equally near centroids the one with the smaller number wins.

All arithmetic is on whole numbers, so the result doesn't depend on how the rows
are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from avisos.llm.vectors import as_lists, exact_sums, floor_means, whole_numbers
from avisos.session import stored

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
CHUNK = 2_048  # vectors searched at once
FAR = np.iinfo(np.int64).max


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, size = centroids.shape
    dims = np.arange(size)
    lists = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, lists, axis=0)
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], axis=1)  # next entry upward
    below = above - 1  # next entry downward
    exact = np.full((len(vectors), count), FAR)
    open_ = np.arange(len(vectors))
    while len(open_):
        own, up, down = vectors[open_], above[open_], below[open_]
        rise = np.where(up < count, values[np.minimum(up, count - 1), dims] - own, FAR)
        fall = np.where(down >= 0, own - values[np.maximum(down, 0), dims], FAR)
        falls = fall <= rise
        met = np.zeros((len(open_), count), bool)
        met[np.arange(len(open_))[:, None], lists[np.where(falls, down, up), dims]] = True
        row, centroid = np.nonzero(met & (exact[open_] == FAR))
        exact[open_[row], centroid] = ((own[row] - centroids[centroid]) ** 2).sum(axis=1)
        bound = (np.minimum(fall, rise) ** 2).sum(axis=1)
        below[open_], above[open_] = down - falls, up + ~falls
        found = exact[open_]
        open_ = open_[(bound <= found.min(axis=1)) & (found == FAR).any(axis=1)]
    return exact.argmin(axis=1), exact.min(axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector."""
    parts = [_nearest(vectors[k:k + CHUNK], centroids) for k in range(0, len(vectors), CHUNK)]
    return (np.concatenate([x for x, _ in parts] or [np.zeros(0, np.int64)]),
            np.concatenate([x for _, x in parts] or [np.zeros(0, np.int64)]))


def first_centroids(rows: DataFrame, size: int, scale: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = whole_numbers(batch.column("vector"), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(places), as_lists(values)], ["vec_id", "vector"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.mapInArrow(run, "vec_id long, vector array<long>").orderBy(draw.asc_nulls_last(), "vector").limit(clusters)
    return np.array([r.vector for r in first.collect()], np.int64).reshape(-1, size)


def _means(rows: DataFrame, centroids: np.ndarray, size: int, scale: int) -> np.ndarray:
    """The centroids moved to the means of the vectors nearest to them."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        _, values = whole_numbers(batch.column("vector"), size, scale)
        cluster, _ = nearest(values, centroids)
        sums = np.zeros((len(centroids), size + 1), np.int64)
        np.add.at(sums, cluster, np.column_stack((values, np.ones(len(values), np.int64))))
        return sums.ravel()

    sums = exact_sums(rows, count, len(centroids) * (size + 1)).reshape(-1, size + 1)
    return floor_means(centroids, sums[:, :-1], sums[:, -1])


def cluster_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256 of each vector.

    ``vectors``: vec_id, embedding. A component counts as the whole number below
    ``scale`` times its value; beyond 2**27 it is cut. Vectors with another number
    of components than ``size``, and those with null, NaN or infinite ones, give no
    row. Repeated rows each give theirs and may start a centroid each; a vector
    without an id starts one only if others are too few. No vectors give no rows.
    Sums beyond a long are null.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    centroids = first_centroids(rows, size, scale, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(rows, centroids, size, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = whole_numbers(batch.column("vector"), size, scale)
            cluster, distance = nearest(values, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(places), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = stored(rows.mapInArrow(run, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for k, x in enumerate(centroids.tolist())]
    named = found.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.agg(F.try_sum("distance")).scalar()
    by_cluster = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).withColumn("inertia", inertia)
    return (found.join(F.broadcast(by_cluster.join(F.broadcast(named), "cluster")), "cluster")  # a row for each centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
