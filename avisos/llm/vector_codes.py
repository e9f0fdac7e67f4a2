"""Vectors compressed to short codes: product quantisation with pivots.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. The entries move to the means of
their parts in each round; the parts don't move. So the distances from every part
to a few fixed pivots are computed once and written. In a round only the distances
from the pivots to the entries are new. By the triangle inequality the difference
of the two bounds the distance from part to entry from below. Entries are tried in
the order of this bound, until it exceeds the best exact distance.

Bounds are floating-point and a little too low on purpose; what decides are exact
squared distances of whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from avisos.llm.vectors import as_lists, exact_sums, floor_means, from_lists, whole_numbers
from avisos.session import stored

SIZE = 64
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 3
_HEX = np.array([f"{k:02x}" for k in range(256)])


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far apart: each next one has the largest distance to those before."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def squares(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each pivot."""
    return ((points[:, None] - pivots[None]) ** 2).sum(axis=2)


def search(points: np.ndarray, away: np.ndarray, entries: np.ndarray, entry_away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point, the smaller
    number of equally near ones.

    ``away``, ``entry_away``: distances of points and entries to the same pivots.
    """
    bound = np.zeros((len(points), len(entries)))
    for own, others in zip(away.T, entry_away.T):
        np.maximum(bound, np.abs(own[:, None] - others), out=bound)
    bound = bound ** 2 * (1 - 1e-9) - 1e-3
    order = bound.argsort(axis=1)
    best, entry = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    left = np.arange(len(points))
    for turn in range(len(entries)):
        ask = order[left, turn]
        open_ = bound[left, ask] <= best[left]
        left, ask = left[open_], ask[open_]
        if not len(left):
            break
        exact = ((points[left] - entries[ask]) ** 2).sum(axis=1)
        better = (exact < best[left]) | ((exact == best[left]) & (ask < entry[left]))
        best[left[better]], entry[left[better]] = exact[better], ask[better]
    return entry, best


def _entries_of(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (vector, position, component), and the entry and squared distance of each."""
    positions, _, width = codebooks.shape
    parts = from_lists(batch.column("parts"), positions * width).reshape(-1, positions, width)
    away = np.sqrt(from_lists(batch.column("away"), positions * pivots.shape[1])).reshape(len(parts), positions, -1)
    found = [search(parts[:, k], away[:, k], codebooks[k], np.sqrt(squares(codebooks[k], pivots[k]))) for k in range(positions)]
    return parts, np.stack([x for x, _ in found], axis=1), np.stack([x for _, x in found], axis=1)


def _means(rows: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts."""
    positions, entries, width = codebooks.shape

    def count(batch: pa.RecordBatch) -> np.ndarray:
        parts, entry, _ = _entries_of(batch, codebooks, pivots)
        slot = (np.arange(positions) * entries + entry).ravel()
        sums = np.zeros((positions * entries, width + 1), np.int64)
        np.add.at(sums, slot, np.column_stack((parts.reshape(-1, width), np.ones(len(slot), np.int64))))
        return sums.ravel()

    sums = exact_sums(rows, count, positions * entries * (width + 1)).reshape(-1, width + 1)
    return floor_means(codebooks.reshape(-1, width), sums[:, :-1], sums[:, -1]).reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code (two hex digits a part), error (squared distances of the parts to
    their entries, summed), label_error (errors summed over all vectors of the label,
    null being one) and codebooks_sha256 of each vector.

    ``vectors``: vec_id, embedding, label. A component counts as the whole number
    below ``scale`` times its value; beyond 2**27 it is cut. The codebooks start as
    the parts of the vectors with the smallest ids, null last; ``entries`` is at most
    256. Vectors with another number of components than ``size``, and those with null,
    NaN or infinite ones, give no row. Repeated rows each give theirs. No vectors give
    no rows. Sums beyond a long are null.
    """
    spark, width = vectors.sparkSession, size // parts
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = whole_numbers(batch.column("vector"), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(places), as_lists(values)], ["vec_id", "parts"])

    first = rows.select("vec_id", "vector").mapInArrow(cut, "vec_id long, parts array<long>").orderBy(
        F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()
    codebooks = np.array([r.parts for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(x, PIVOTS) for x in codebooks]) if first else np.zeros((parts, 1, width), np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = whole_numbers(batch.column("vector"), size, scale)
            away = [squares(x, y) for x, y in zip(values.reshape(-1, parts, width).transpose(1, 0, 2), pivots)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(places), batch.column("label").take(places), as_lists(values),
                 as_lists(np.concatenate(away, axis=1))], ["vec_id", "label", "parts", "away"])

    label = rows.schema["label"].dataType.simpleString()
    measured = stored(rows.mapInArrow(measure, f"vec_id long, label {label}, parts array<long>, away array<long>"), "vector-codes")
    for _ in range(rounds if first else 0):
        codebooks = _means(measured, codebooks, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entry, error = _entries_of(batch, codebooks, pivots)
            codes = ["".join(x) for x in _HEX[entry]]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    coded = stored(measured.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
