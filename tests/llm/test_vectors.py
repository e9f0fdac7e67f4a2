"""Vector clusters and codes against plain computations over all pairs."""

import hashlib
import math
import random

import pytest

from avisos.llm.vector_clusters import cluster_vectors
from avisos.llm.vector_codes import encode_vectors

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, parts int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors on a coarse grid, so that distances tie; copies, and ones that don't count."""
    rng = random.Random(4)
    spots = [[rng.randrange(-8, 8) / 16 for _ in range(64)] for _ in range(40)]
    found = [(k, [x + rng.choice((0, 0, 1 / 64)) for x in rng.choice(spots)], rng.choice((None, 1, 2)), "x", k) for k in range(400)]
    found += [(400 + k, spots[0], 1, "x", 0) for k in range(90)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] + [0.5] * 63]
    return found + [(500 + k, x, 1, None, None) for k, x in enumerate(odd)] + [(600, [1e30] + [-1e30] * 63, 9, "x", 1)]


def kept(rows, scale):
    good = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [max(-2 ** 27, min(2 ** 27, math.floor(x * scale))) for x in r[1]], r[2]) for r in good]


def nearest(point, centers):
    return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centers))


def moved(points, centers):
    own = [[] for _ in centers]
    for p in points:
        own[nearest(p, centers)[1]].append(p)
    return [[sum(x) // len(x) for x in zip(*ps)] if ps else c for ps, c in zip(own, centers)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters_equal_all_distances(spark, rows):
    vectors = kept(rows, 64)
    drawn = sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centers = [v for _, v, _ in drawn[:16]]
    for _ in range(3):
        centers = moved([v for _, v, _ in vectors], centers)
    expected = {key: nearest(v, centers) for key, v, _ in vectors}
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(expected)
    of = lambda k: sum(d for d, c in expected.values() if c == k)
    assert all((r.cluster_inertia, r.inertia, r.centroid_sha256) == (
        of(r.cluster), sum(d for d, _ in expected.values()), digest(centers[r.cluster])) for r in found)


def test_codes_equal_all_distances(spark, rows):
    vectors = kept(rows, 256)
    part = lambda v, k: v[4 * k:4 * k + 4]
    books = [[part(v, k) for _, v, _ in sorted(vectors)[:64]] for k in range(16)]
    for _ in range(2):
        books = [moved([part(v, k) for _, v, _ in vectors], book) for k, book in enumerate(books)]
    coded = {}
    for key, v, label in vectors:
        near = [nearest(part(v, k), book) for k, book in enumerate(books)]
        coded[key] = ("".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), label)
    by_label = {x: sum(error for _, error, label in coded.values() if label == x) for x in (None, 1, 2, 9)}
    whole = digest([x for book in books for entry in book for x in entry])
    found = encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == {
        key: (code, error, by_label[label], whole) for key, (code, error, label) in coded.items()}
    assert len(found) == len(coded)


def test_few_repeated_and_no_vectors(spark):
    two = [(None, [0.25] * 64, None, "x", 1), (7, [0.5] * 64, 3, "x", 1), (7, [0.5] * 64, 3, "x", 1)]
    vectors = spark.createDataFrame(two, VECTORS)
    # The repeated vector starts the first two centroids; the second stays empty.
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in cluster_vectors(vectors).collect()) == [(0, 2, 0, 0), (7, 0, 0, 0), (7, 0, 0, 0)]
    assert sorted((r.vec_id or 0, r.code[:2], r.error, r.label_error) for r in encode_vectors(vectors).collect()) == [
        (0, "02", 0, 0), (7, "00", 0, 0), (7, "00", 0, 0)]
    none = vectors.limit(0)
    assert cluster_vectors(none).count() == encode_vectors(none).count() == 0
