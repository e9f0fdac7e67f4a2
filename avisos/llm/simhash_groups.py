"""Groups of near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are linked. To find all links without comparing every pair,
the distinct fingerprints are dealt to shards by a vantage-point tree: each node
holds a fingerprint and a radius, near fingerprints go to one branch and far
ones to the other. By the triangle inequality two linked fingerprints can be
parted only where one lies within the link distance of the radius; such
fingerprints also visit the other branch. A task then searches one shard in the
same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from avisos.llm.columns import unused
from avisos.llm.components import components
from avisos.llm.words import Words, split_words
from avisos.session import stored

HASH_SEED = 42
SHARD_ROWS = 20_000  # distinct fingerprints a shard is made for
SAMPLE_ROWS = 65_536  # fingerprints the tree is fitted on; all are placed by it
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()  # a byte for each bit
LEAF_ROWS = 256  # a shard is searched pair by pair below this size


def _shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each document's shingles, and per document the first shingle's index."""
    blank = np.ones(len(words.text) + 1, bool)
    for_each = np.zeros(len(words.text) + 1, np.int8)
    for_each[words.start] += 1
    for_each[words.end] -= 1
    blank = np.cumsum(for_each[:-1], dtype=np.int8) == 0
    keep = ~blank
    keep[words.end] = True  # one separator after each word
    text = np.where(blank, np.uint8(0x20), words.text)[keep].tobytes()
    place = np.cumsum(keep) - 1
    start, end = place[words.start], place[words.end]
    count = np.diff(words.bounds)
    shingles = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], shingles)
    last = np.minimum(at + length, np.repeat(words.bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_digest
    joined = b"".join([digest(text[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[last].tolist())])
    return np.frombuffer(joined, np.uint8).reshape(-1, 8), bounds


def _votes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many hashes of each document set each bit; ``first``: where documents begin.

    Eight one-byte counters are added at once, for at most 255 hashes in a row.
    """
    steps = -(-np.diff(np.append(first, len(hashes))) // 255)
    begin = np.concatenate(([0], np.cumsum(steps)))[:-1]
    parts = np.repeat(first, steps) + 255 * (np.arange(steps.sum()) - np.repeat(begin, steps))
    counters = np.add.reduceat(_SPREAD[hashes], parts, axis=0).view(np.uint8)
    return np.add.reduceat(counters, begin, axis=0, dtype=np.int64)


def fingerprints(texts: pa.Array, length: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is set in over half the shingle
    hashes. A text without words has fingerprint 0."""
    found = np.zeros(len(texts), np.uint64)
    for words in split_words(texts, lower=True):
        hashes, bounds = _shingle_hashes(words, length)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            votes = _votes(hashes, bounds[filled])
            major = votes * 2 > np.diff(bounds)[filled, None]
            found[words.first + filled] = np.packbits(major, axis=1).view(">u8").ravel()
    return found


def add_fingerprint(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = fingerprints(batch.column("text"), length).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array(codes)],
                                             ["doc_id", "text_hash", "code"])

    text = F.col("text").cast("string")
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
            .mapInArrow(run, "doc_id long, text_hash long, code long"))


def grow_tree(sample: np.ndarray, depth: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A vantage-point tree of 2**depth leaves, in heap order: the vantage points
    and the radius that parts the sample at each in halves."""
    random = np.random.default_rng(seed)
    points, radii = np.zeros(2 ** depth - 1, np.uint64), np.zeros(2 ** depth - 1, np.uint8)
    parts = {0: sample}
    for node in range(len(points)):
        part = parts.pop(node)
        part = part if len(part) else sample
        points[node] = part[random.integers(len(part))]
        away = np.bitwise_count(part ^ points[node])
        radii[node] = np.median(away)
        parts[2 * node + 1], parts[2 * node + 2] = part[away <= radii[node]], part[away > radii[node]]
    return points, radii


def place(codes: np.ndarray, home: np.ndarray, points: np.ndarray, radii: np.ndarray,
          distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaf, code and whether it lives there, for every leaf a code must be in.

    A code with ``home`` lives in one leaf, and visits leaves where a partner may
    live: from the far branch to the near one, so that each pair meets once. A
    code without visits every leaf where a partner may live.
    """
    node = np.zeros(len(codes), np.int64)
    while len(node) and node[0] < len(points):
        away, radius = np.bitwise_count(codes ^ points[node]).astype(np.int16), radii[node].astype(np.int16)
        near = np.where(home, away <= radius, away <= radius + distance)
        far = np.where(home, away > radius, away > radius - distance)
        visit = home & far & (away <= radius + distance)
        node = np.concatenate((2 * node[near] + 1, 2 * node[far] + 2, 2 * node[visit] + 1))
        codes = np.concatenate((codes[near], codes[far], codes[visit]))
        home = np.concatenate((home[near], home[far], np.zeros(visit.sum(), bool)))
    return node - len(points), codes, home


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` items reaches over the links a-b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(before, root):
            break
    return root


def link(codes: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every group which all links of a shard would join.

    Compares codes that live in the shard with all in it. Only one link per code
    is returned, so a dense group costs rows in proportion to its size.
    """
    codes, back = np.unique(codes, return_inverse=True)
    lives = np.zeros(len(codes), bool)
    lives[back[home]] = True
    root = np.arange(len(codes))
    depth = max(0, int(np.ceil(np.log2(max(1, lives.sum()) / LEAF_ROWS))))
    leaf, placed, stays = place(codes, lives, *grow_tree(codes[lives], depth), distance)
    order = np.argsort(leaf, kind="stable")
    leaf, placed, stays = leaf[order], placed[order], stays[order]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(leaf)) + 1, [len(leaf)]))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        own, seen = placed[lo:hi][stays[lo:hi]], placed[lo:hi]
        step = max(1, (1 << 20) // max(1, len(seen)))
        for k in range(0, len(own), step):
            x, y = np.nonzero(np.bitwise_count(own[k:k + step, None] ^ seen[None]) <= distance)
            a, b = np.searchsorted(codes, own[k + x]), np.searchsorted(codes, seen[y])
            apart = root[a] != root[b]
            if apart.any():
                root = _roots(len(codes), np.concatenate((np.arange(len(codes)), a[apart])),
                              np.concatenate((root, b[apart])))
    joined = np.flatnonzero(root != np.arange(len(codes)))
    return codes[joined], codes[root[joined]]


def links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the distinct values of ``code`` that connect exactly
    the groups formed by all pairs at most ``distance`` bits apart."""
    rows = codes.count()
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS))))
    depth = min(depth, int(np.log2(SAMPLE_ROWS)) - 4)
    sample = np.zeros(1, np.uint64)
    if depth:
        share = max(1, rows // (SAMPLE_ROWS // 2))
        picked = codes.where(F.pmod(F.xxhash64("code"), F.lit(share)) == 0).limit(SAMPLE_ROWS).toPandas()
        sample = np.sort(picked["code"].to_numpy(np.int64)).view(np.uint64)
    points, radii = grow_tree(sample, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            leaf, code, home = place(codes, np.ones(len(codes), bool), points, radii, distance)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(code.view(np.int64)), pa.array(home)],
                                             ["shard", "code", "home"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = link(shard["code"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool), distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (codes.select("code").mapInArrow(deal, "shard long, code long, home boolean")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def _named_groups(coded: DataFrame, distance: int) -> DataFrame:
    """(code, least) of each fingerprint of ``coded`` (doc_id, text_hash, code): the
    smallest doc_id and text_hash of its group, null if all its doc_ids are."""
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    codes = stored(coded.groupBy("code").agg(F.min(document).alias("least")), "simhash")
    parts = stored(components(links(codes, distance)), "simhash")
    named = codes.join(parts, codes.code == parts.node, "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    return named.select("code", "root").join(named.groupBy("root").agg(F.min("least").alias("least")), "root").select("code", "least")


def group_documents(docs: DataFrame, length: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    fingerprint: 16 hex digits. component_id: the smallest doc_id that can be
    reached over links of at most ``distance`` differing bits, itself included.
    A null or blank text has fingerprint zero and is linked like any other.
    Repeated rows stay. A null doc_id is kept and never names a component, unless
    it has none but null ids. No rows give no rows.
    """
    coded = stored(add_fingerprint(docs, length), "simhash")
    return (coded.join(_named_groups(coded, distance), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("least.doc_id").alias("component_id")))


def keep_one(docs: DataFrame, length: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each group, and its
    columns as they are. Of rows with the same doc_id and text one stays; different
    texts are different documents. Rows without a doc_id all stay."""
    coded = stored(add_fingerprint(docs, length), "simhash")
    text_hash = unused(docs, "text_hash")
    chosen = _named_groups(coded, distance).where("least is not null").select("least.*").distinct().toDF("doc_id", text_hash)
    return (docs.withColumn(text_hash, F.xxhash64(F.col("text").cast("string"))).join(chosen, ["doc_id", text_hash], "left_semi")
            .dropDuplicates(["doc_id", text_hash]).select(docs.columns).union(docs.where("doc_id is null")))
