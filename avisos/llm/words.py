"""Words of whole Arrow text columns as numpy arrays.

A word is a run of characters other than space and the controls 0x09-0x0D.
The text of many documents is handled as one byte array, so that splitting and
hashing cost a few nanoseconds a byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21  # documents handled at once; a longer document is a chunk of its own

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


@dataclass
class Words:
    """Words of consecutive documents.

    ``first``: index of the chunk's first document in the column; ``text``: the
    bytes, each document ended by a line feed; ``start``/``end``: bytes of each
    word; ``bounds``: per document the index of its first word, and the total.
    """

    first: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    doc_end: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a string column, chunk by chunk; null texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    closed = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = closed.buffers()
    ends = np.frombuffer(offsets, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(closed):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        text = data[ends[first]:ends[last]]
        text = _LOWER[text] if lower else text
        blank = _BLANK[text]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if not blank[0]:
            edges = np.concatenate(([0], edges))
        start, end = edges[::2], edges[1::2]
        doc_end = ends[first + 1:last + 1] - ends[first]
        yield Words(first, text, start, end[:len(start)],
                    np.concatenate(([0], np.searchsorted(start, doc_end))), doc_end)
        first = last


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
    size = len(words.text)
    if not _powers or len(_powers[0]) < size:
        grown = max(size, CHUNK_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.full(grown, x, np.uint64)) for x in (_BASE, inverse)]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.text] * _powers[0][:size], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * _powers[1][words.start])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by its first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + len(out)]
    return mix(out)
