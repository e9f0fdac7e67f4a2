"""Vectors of whole numbers in Arrow batches, and exact sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

LIMIT = 1 << 27  # larger components are cut to it: squared distances of up to 64 of them fit a long


def whole_numbers(vectors: pa.Array, size: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """The places of the vectors with exactly ``size`` components, none null, NaN
    or infinite, and those components times ``scale``, rounded down."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    most = LIMIT / scale
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite]
    return pa.array(places), np.floor(np.clip(values[finite], -most, most) * scale).astype(np.int64)


def as_lists(values: np.ndarray) -> pa.Array:
    """The rows of ``values`` as an Arrow list column of longs."""
    rows, size = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * size, pa.int32()), pa.array(values.ravel(), pa.int64()))


def from_lists(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def exact_sums(rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sums, over all batches of ``rows``, of the ``size`` longs ``count`` gives for each.

    Each task adds up its own; only ``size`` numbers reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["slot", "total"])

    sums = np.zeros(size, np.int64)
    for slot, total in rows.mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        sums[slot] = total
    return sums


def floor_means(centers: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Componentwise floor of each center's mean; a center nothing was added to stays."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centers)
