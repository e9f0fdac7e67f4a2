"""Documents that hold benchmark items, exactly or slightly changed.

Windows as long as an item slide over the documents; a document shorter than the
item is one window. A window and an item are
compared by SimHash fingerprints of their five-word shingles: items are filed
under each byte-sized block of their fingerprint and under the values near it,
so that every fingerprint within the search radius shares a block. What is found
is confirmed by the exact weighted similarity of the shingles.

Only windows that hold a shingle of some item of their length are looked up;
others have similarity zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from avisos.llm.words import Words, hash_runs, hash_words, split_words

SHINGLE = 5
SIMILARITY = 0.8
# Two fingerprints within RADIUS bits differ by BLOCK_RADIUS bits or fewer in some byte:
# with one more in each of the eight they would differ in 24.
BLOCK_RADIUS = 2
RADIUS = 8 * (BLOCK_RADIUS + 1) - 1
ITEMS_AT_ONCE = 20_000  # items sent to the tasks together; more take further passes

_NEAR = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ np.uint8(x)) <= BLOCK_RADIUS).tolist()
         for x in range(256)]


def shingle_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle codes by first word, and whether the shingle stays in its document.
    A document of fewer words has one shingle of them all."""
    hashes = hash_words(words)
    codes, valid = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), bool)
    runs = hash_runs(hashes, SHINGLE)
    codes[:len(runs)] = runs
    count = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], count) - np.arange(len(hashes))
    valid[:] = left >= SHINGLE
    for k in range(1, SHINGLE):
        short = words.bounds[:-1][count == k]
        codes[short] = sum((hashes[short + j] * np.uint64(2 * j + 3) for j in range(k)), np.uint64(k))
        valid[short] = True
    return codes, valid


def _prefix_votes(codes: np.ndarray) -> np.ndarray:
    """Row i: how many of the first i codes set each bit."""
    bits = np.unpackbits(codes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(codes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=votes[1:])
    return votes


def _fingerprint(votes: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(votes * 2 > size, axis=1).view(">u8").ravel().astype(np.uint64)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    return sum((a & b).values()) / max(1, sum((a | b).values()))


class ItemIndex:
    """The items of one length, by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.ids = [x for x, _ in items]
        self.bags = [Counter(codes.tolist()) for _, codes in items]
        self.shingles = np.unique(np.concatenate([codes for _, codes in items]))
        self.codes = np.concatenate([_fingerprint(_prefix_votes(c)[-1:], len(c)) for _, c in items])
        self.filed: dict[tuple[int, int], list[int]] = {}
        for item, blocks in enumerate(self.codes.view(np.uint8).reshape(-1, 8).tolist()):
            for k, block in enumerate(blocks):
                for value in _NEAR[block]:
                    self.filed.setdefault((k, value), []).append(item)

    def near(self, code: np.uint64) -> np.ndarray:
        """Items within RADIUS of a fingerprint."""
        found = np.array(sorted({item for at in enumerate(np.array([code]).view(np.uint8).tolist()) for item in self.filed.get(at, ())}), int)
        return found[np.bitwise_count(self.codes[found] ^ code) <= RADIUS]


class BenchmarkIndex:
    """All items by their number of shingles, and the sizes in which a shingle occurs."""

    def __init__(self, by_size: dict[int, list[tuple[int, np.ndarray]]]) -> None:
        self.by_size = {size: ItemIndex(items) for size, items in by_size.items()}
        self.sizes: dict[int, set[int]] = {}
        for size, index in self.by_size.items():
            for code in index.shingles.tolist():
                self.sizes.setdefault(code, set()).add(size)
        self.maybe = np.zeros(1 << 20, bool)  # rules out most shingles by their last bits
        self.maybe[self._last_bits(np.array(list(self.sizes), np.uint64))] = True

    def _last_bits(self, codes: np.ndarray) -> np.ndarray:
        return codes & np.uint64(len(self.maybe) - 1)

    def hits(self, codes: np.ndarray) -> list[int]:
        """Places of the shingles that some item has."""
        at = np.flatnonzero(self.maybe[self._last_bits(codes)])
        return [place for place, code in zip(at.tolist(), codes[at].tolist()) if code in self.sizes]


def build_index(rows: list[tuple[int, str]]) -> BenchmarkIndex:
    """The index of items (id, text). Items without words are left out."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    texts = pa.array([text for _, text in rows], pa.string())
    for words in split_words(texts, lower=True):
        codes, valid = shingle_codes(words)
        for k in range(len(words)):
            own = slice(words.bounds[k], words.bounds[k + 1])
            if len(found := codes[own][valid[own]]):
                by_size.setdefault(len(found), []).append((rows[words.first + k][0], found))
    return BenchmarkIndex(by_size)


def _search(codes: np.ndarray, hits: list[int], size: int, index: ItemIndex) -> Iterator[tuple[int, int, float]]:
    """(first shingle, item, similarity) of each matching window of ``size`` shingles that holds a hit.
    A text of fewer shingles is one window."""
    if len(codes) < SIMILARITY * size:
        return  # too short to be similar
    size = min(size, len(codes))
    starts = np.unique((np.array(hits)[:, None] - np.arange(size)[None]).ravel())
    starts = starts[(starts >= 0) & (starts + size <= len(codes))]
    for part in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
        if not len(part):
            continue
        votes = _prefix_votes(codes[part[0]:part[-1] + size])
        at = part - part[0]
        for start, code in zip(part.tolist(), _fingerprint(votes[at + size] - votes[at], size)):
            near = index.near(code)
            bag = Counter(codes[start:start + size].tolist()) if len(near) else None
            for item in near.tolist():
                if (alike := similarity(bag, index.bags[item])) >= SIMILARITY:
                    yield start, index.ids[item], alike


def find_in_texts(texts: pa.Array, index: BenchmarkIndex) -> list[tuple[int, int, int, int, float]]:
    """(row, item, first word, words, similarity): the best window of each item in each text."""
    found = []
    for words in split_words(texts, lower=True):
        codes, valid = shingle_codes(words)
        hits = np.array([x for x in index.hits(codes) if valid[x]], int)
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        for row in np.unique(rows).tolist():
            first, last = words.bounds[row], words.bounds[row + 1]
            text = codes[first:last][valid[first:last]]
            by_size: dict[int, list[int]] = {}
            for at in (hits[rows == row] - first).tolist():
                for size in index.sizes[int(text[at])]:
                    by_size.setdefault(size, []).append(at)
            best: dict[int, tuple[float, int, int]] = {}
            for size, places in by_size.items():
                for start, item, alike in _search(text, places, size, index.by_size[size]):
                    best[item] = max(best.get(item, (0.0, 0, 0)), (alike, -start, size))
            found += [(words.first + row, item, -start, min(int(last - first), size + SHINGLE - 1), alike)
                      for item, (alike, start, size) in best.items()]
    return found


def _item_parts(items: DataFrame) -> Iterator[BenchmarkIndex]:
    """The items in parts of bounded size, so that any number of them can be searched."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    parts = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    for part in range(parts):
        yield build_index([tuple(x) for x in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, n_words and similarity for each benchmark item
    found in each row of ``docs`` (doc_id, text); ``items``: item_id, text.

    A-Z count as a-z and any white space as one space. Items shorter than a
    shingle are found where a whole document equals them. Null or blank texts hold nothing. Repeated
    documents each give their rows.
    """

    def run(index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_in_texts(batch.column("text"), index.value)
            row, item, first, count, alike = map(list, zip(*found)) if found else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(alike, pa.float64())], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = [rows.mapInArrow(partial(run, docs.sparkSession.sparkContext.broadcast(x)),
                             "doc_id long, item_id long, first_word long, n_words long, similarity double")
             for x in _item_parts(items)]
    out = parts[0]
    for more in parts[1:]:
        out = out.union(more)
    return out


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns as they are."""

    def run(index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            clean[[x[0] for x in find_in_texts(batch.column(at), index.value)]] = False
            yield batch.filter(pa.array(clean))

    at = docs.columns.index("text")
    for part in _item_parts(items):
        docs = docs.mapInArrow(partial(run, docs.sparkSession.sparkContext.broadcast(part)), docs.schema)
    return docs
