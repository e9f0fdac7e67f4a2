"""Removes lines that repeat an earlier line of any document, exactly or nearly.

An exact set-similarity join over the words of lines. The words of a line are
ordered from rare to frequent. Two lines that are similar enough must share one of
their first words (prefix filter), have similar sizes (length filter) and enough
words left after the shared one (positional filter). Each line also has 64 bits, or
128 if it is long, every word flipping one of them; lines with many differing bits have
many differing words. Lines that pass these filters with another one are compared by their Jaccard
similarity.

Words are counted in a table that grows with the documents, by some bits of their
hash. It only has to order words alike everywhere, so the result is exact whatever
shares a count. Words that occur once are left out before the shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from avisos.llm.columns import unused
from avisos.llm.words import Words, hash_words, mix, split_words
from avisos.session import stored

SIMILARITY = 0.8
COUNTS_PER_DOCUMENT = 32
PART = 1 << 16  # counts that are added up at once
COUNT_BITS = (16, 25)  # least and most; beyond, more words share a count and more lines are compared
WANTED_BITS = (16, 27)  # likewise for the table of lines whose words are fetched
SHORT_LINE = 32  # most words of a line that 64 bits tell apart from others
BLOCK_LINES = 4_000  # lines of a group compared in one task; larger groups are dealt to blocks


def _bits(entries: int, bounds: tuple[int, int]) -> int:
    return min(max(entries.bit_length(), bounds[0]), bounds[1])


class Lines:
    """Lines with words of a chunk of documents.

    ``row``, ``number``: document and line number in it; ``key``: hash of its words in
    any order; ``hashes``/``of``: all words, and the index of the line of each.
    """

    def __init__(self, words: Words) -> None:
        self.hashes = hash_words(words)
        breaks = np.flatnonzero(words.text == 10)
        of_word = np.searchsorted(breaks, words.start)
        first = np.diff(of_word, prepend=-1) > 0
        at = of_word[first]
        self.row = np.searchsorted(words.doc_end, breaks[at], "right")
        begin = np.searchsorted(breaks, np.concatenate(([0], words.doc_end[:-1])))
        self.number = at - begin[self.row]
        self.of = np.cumsum(first) - 1
        self.key = mix(np.add.reduceat(self.hashes, np.flatnonzero(first))) if len(at) else self.hashes

    def sets(self, chosen: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of the ``chosen`` lines, the index of the line of each, and where
        each chosen line begins. Words are ordered by ``counts`` if given, else by hash."""
        wanted = np.zeros(len(self.key), bool)
        wanted[chosen] = True
        kept = wanted[self.of]
        codes, line = self.hashes[kept], self.of[kept]
        level = np.zeros(len(codes), np.uint8) if counts is None else counts[slots(codes, counts)]
        if len(self.key) < 1 << 24:  # one number holds line, level and the start of the hash, and sorts much faster
            order = np.argsort(line.astype(np.uint64) << np.uint64(40) | level.astype(np.uint64) << np.uint64(34) | codes >> np.uint64(30))
        else:
            order = np.lexsort((codes, level, line))
        codes, line = codes[order], line[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (line[1:] != line[:-1])
        line = line[new]
        return codes[new], line, np.searchsorted(line, np.append(np.flatnonzero(wanted), len(self.key)))


def slots(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The place of each word in a table of counts."""
    return (hashes & np.uint64(len(counts) - 1)).astype(np.int64)


def _fresh(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Whether each key comes for the first time; adds it to ``seen``."""
    size = len(seen)
    fresh = np.zeros(len(keys), bool)
    for place, key in enumerate(keys.tolist()):
        seen.add(key)
        fresh[place] = len(seen) > size
        size = len(seen)
    return fresh


def find_lines(texts: DataFrame, count_bits: int) -> DataFrame:
    """(key, doc_id, text_hash, line) of each line. Further rows, without a line, hold in
    ``counts`` how often the words of the task occur, for part ``key`` of the places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "doc_id", "text_hash", "line", "counts"]
        total = np.zeros(1 << count_bits, np.uint32)
        for batch in batches:
            for words in split_words(batch.column("text")):
                lines = Lines(words)
                rows = pa.array(words.first + lines.row)
                np.add.at(total, slots(lines.hashes, total), np.uint32(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.key.view(np.int64)), batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                     pa.array(lines.number, pa.int32()), pa.nulls(len(lines.key), pa.binary())], names)
        for part in range(len(total) // PART):
            counts = total[part * PART:(part + 1) * PART]
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                                                  pa.array([zlib.compress(counts.tobytes(), 1)])], names)

    return texts.mapInArrow(run, "key long, doc_id long, text_hash long, line int, counts binary")


def count_levels(counted: DataFrame, count_bits: int) -> np.ndarray:
    """A byte for each place: 0 if its words occur once, else the binary logarithm of how often.

    ``counted``: key, counts, as given by ``find_lines``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(PART, np.int64)
        level = lambda: pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.log2(np.maximum(total, 1)).astype(np.uint8).tobytes()])], ["key", "levels"])
        for batch in batches:
            for key, counts in zip(batch.column("key").to_pylist(), batch.column("counts")):
                if part not in (None, key):
                    yield level()
                    total[:] = 0
                part = key
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        if part is not None:
            yield level()

    table = np.zeros(1 << count_bits, np.uint8)
    for row in counted.repartition("key").sortWithinPartitions("key").mapInArrow(add, "key long, levels binary").collect():
        table[row.key * PART:(row.key + 1) * PART] = np.frombuffer(row.levels, np.uint8)
    return table


def flipped_bits(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits of each line, in two rows of 64: every word flips one of them. Short lines
    have both rows joined in the first; the second is empty and takes no room in a shuffle."""
    bits = np.uint64(1) << (codes >> np.uint64(58))
    halves = np.stack([np.where(codes >> np.uint64(57) & np.uint64(1) == half, bits, np.uint64(0)) for half in (0, 1)])
    if not len(codes):
        return halves
    first, second = np.bitwise_xor.reduceat(halves, bounds[:-1], axis=1)
    short = np.diff(bounds) <= SHORT_LINE
    return np.stack([np.where(short, first ^ second, first), np.where(short, np.uint64(0), second)])


def pack_places(codes: np.ndarray, size: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(post, place): 40 bits of a word, followed by the size of its line and the word's
    place in it. Sizes of 4,096 or more do not fit; then ``place``, else 0, has the size
    times 2**32, plus the place."""
    fits = size < 4096
    post = codes >> np.uint64(24) << np.uint64(24) | np.where(fits, size << 12 | at, 0).astype(np.uint64)
    return post, np.where(fits, 0, size << 32 | at)


def unpack_places(post: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, place), where each place is the size of the line times 2**32, plus the place of the word."""
    return (post.view(np.uint64) >> np.uint64(24)).astype(np.int64), np.where(place == 0, (post >> 12 & 4095) << 32 | post & 4095, place)


def find_prefixes(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """(post, key, flips, more_flips, place): the first words of each line, rare ones first, as
    many as two similar lines must share one of. Lines repeated within a task
    give theirs once.

    flips, more_flips: see ``flipped_bits``; post, place: see ``pack_places``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for words in split_words(batch.column("text")):
                lines = Lines(words)
                chosen = np.flatnonzero(_fresh(lines.key, seen))
                codes, _, bounds = lines.sets(chosen, counts)
                size = np.diff(bounds)
                of = np.repeat(np.arange(len(size)), size)
                at = np.arange(len(codes)) - bounds[of]
                flips = flipped_bits(codes, bounds)
                first = (at <= size[of] - np.ceil(SIMILARITY * size[of] - 1e-9)) & (counts[slots(codes, counts)] > 0)
                of = of[first]
                post, place = pack_places(codes[first], size[of], at[first])
                columns = [post, lines.key[chosen][of], *flips[:, of], place]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["post", "key", "flips", "more_flips", "place"])

    return texts.select("text").mapInArrow(run, "post long, key long, flips long, more_flips long, place long")


def _may_match(flips: list[np.ndarray], size: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines ``a`` and ``b``, which share the words at ``at``, can be similar enough."""
    both = size[a] + size[b]
    need = np.ceil(SIMILARITY / (1 + SIMILARITY) * both - 1e-9)
    first, second = ((x[a] ^ x[b]).view(np.uint64) for x in flips)
    short = np.minimum(size[a], size[b]) <= SHORT_LINE
    differ = np.bitwise_count(np.where(short, first ^ second, first)).astype(int) + np.where(short, 0, np.bitwise_count(second))
    return ((np.minimum(size[a], size[b]) >= SIMILARITY * np.maximum(size[a], size[b]) - 1e-9)
            & (np.minimum(size[a] - at[a], size[b] - at[b]) >= need) & (differ <= both - 2 * need))


def matching_rows(word: np.ndarray, key: np.ndarray, flips: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """Which rows, ordered by word, may match another one of the same word. Where
    more than ``BLOCK_LINES`` have a word, all may."""
    size, at = place >> 32, place & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
    run = np.repeat(np.diff(np.append(first, len(word))), np.diff(np.append(first, len(word))))
    found = run > BLOCK_LINES
    a = np.flatnonzero(~found)
    for step in range(1, BLOCK_LINES):
        a = a[a + step < len(word)]
        a = a[word[a] == word[a + step]]
        if not len(a):
            break
        match = a[(key[a] != key[a + step]) & _may_match(flips, size, at, a, a + step)]
        found[match] = found[match + step] = True
    return found


def find_partners(posts: DataFrame) -> DataFrame:
    """(group, key, place) of the lines that may match another. Lines that may match
    by the same word are a group; words with the same lines give the same one."""

    def check(columns: list[np.ndarray]) -> pa.RecordBatch:
        word, key, *flips, place = columns
        kept = matching_rows(word, key, flips, place)
        word, key, place = word[kept], key[kept], place[kept]
        first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
        order = np.lexsort((key, word))  # a line comes once from every task that has it
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (word[order][1:] != word[order][:-1])
        once = np.where(new, mix(key[order].view(np.uint64)), np.uint64(0))
        group = np.repeat(np.bitwise_xor.reduceat(once, first) if len(first) else once, np.diff(np.append(first, len(word))))
        return pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), pa.array(key), pa.array(place)], ["group", "key", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 5
        large = None  # the word of a group that is passed on as it comes
        for batch in batches:
            post, *others, place = (x.to_numpy() for x in batch.columns)
            word, place = unpack_places(post, place)
            rows = [np.concatenate((x, y)) for x, y in zip(held, [word, *others, place])]
            word = rows[0]
            if large is not None:
                same = int(np.searchsorted(word != large, True))
                yield _whole_group(large, [x[:same] for x in rows])
                rows = [x[same:] for x in rows]
                word, large = rows[0], large if same == len(word) else None
            last = int(np.flatnonzero(word != word[-1])[-1]) + 1 if len(word) and (word != word[-1]).any() else 0
            if last:
                yield check([x[:last] for x in rows])
            held = [x[last:] for x in rows]
            if len(held[0]) > BLOCK_LINES:
                large = held[0][0]
                yield _whole_group(large, held)
                held = [x[:0] for x in held]
        if len(held[0]):
            yield check(held)

    return posts.repartition(F.shiftrightunsigned("post", 24)).sortWithinPartitions("post").mapInArrow(run, "group long, key long, place long")


def _whole_group(word: int, rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows[1]), word)), pa.array(rows[1]), pa.array(rows[-1])], ["group", "key", "place"])


def wanted_keys(keys: DataFrame) -> np.ndarray:
    """A packed table of bits, set at the last bits of each key."""
    bits = _bits(16 * keys.count(), WANTED_BITS)
    place = F.col("key").bitwiseAND((1 << bits) - 1)
    parts = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits")).collect()
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts:
        table[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def may_be_wanted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set in the table of ``wanted_keys``: so for all keys in it, and a few others."""
    place = keys.view(np.uint64) & np.uint64(8 * len(wanted) - 1)
    return (wanted[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def find_sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, words) of the lines whose key is in ``keys``. Within a pair of lines
    half a hash tells words apart, which halves what is shuffled."""
    wanted = wanted_keys(keys)  # lines that pass it by chance are dropped by the join below

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for words in split_words(batch.column("text")):
                lines = Lines(words)
                kept = np.flatnonzero(may_be_wanted(lines.key, wanted))
                kept = kept[_fresh(lines.key[kept], seen)]
                codes, _, bounds = lines.sets(kept)
                codes = (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(lines.key[kept].view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes))],
                                                 ["key", "words"])

    return texts.select("text").mapInArrow(run, "key long, words array<int>").join(keys, "key", "left_semi").dropDuplicates(["key"])


def _later_matches(lines: list[tuple]) -> Iterator[tuple[int, bool]]:
    """(key, whether it matches an earlier line) of the lines (key, size, at, asks,
    words), in order, that ask."""
    earlier: list[tuple] = []  # those that matched none first, as most later lines match one of them
    matched: list[tuple] = []
    for key, size, at, asks, words in lines:
        own, found = set(words), False
        for other_size, other_at, other in chain(earlier, matched) if asks else ():
            need = SIMILARITY / (1 + SIMILARITY) * (size + other_size) - 1e-9
            if min(size, other_size) < SIMILARITY * max(size, other_size) - 1e-9 or min(size - at, other_size - other_at) < need:
                continue
            if len(own & other) >= need:
                found = True
                break
        (matched if found else earlier).append((size, at, own))
        if asks:
            yield key, found


def compare_lines(rows: DataFrame, *cell: str) -> DataFrame:
    """(*cell, key, found) of the lines that ask: whether one before them in their cell is similar.

    ``rows``: the columns of ``cell``, first, key, size, at, asks and words.
    """
    dealt = (rows.select(*cell, "first", "key", "size", "at", "asks", "words")
             .repartition(*cell).sortWithinPartitions(*cell, "first", "key").drop("first"))
    schema = ", ".join(f"{c} long" for c in cell) + ", key long, found boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines, current = [], None
        names = [*cell, "key", "found"]
        for batch in batches:
            done: list[tuple] = []
            for at, *line in zip(zip(*[batch[c] for c in cell]), *[batch[c] for c in ("key", "size", "at", "asks", "words")]):
                if at != current:
                    done += [(*current, *x) for x in _later_matches(lines)] if lines else []
                    lines, current = [], at
                lines.append(line)
            yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame([(*current, *x) for x in _later_matches(lines)] if lines else [], columns=names)

    return dealt.mapInPandas(run, schema)


def _blocks(lines: str) -> Column:
    return F.ceil(F.col(lines) / BLOCK_LINES).cast("long")


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def compare_blocks(rows: DataFrame) -> DataFrame:
    """Keys of similar lines in groups too large for one task.

    ``rows``: group, blocks (of the group), first, key, size, at, words. Lines are
    first compared within their block. Those that match there are settled, as are
    nearly all variants of one line. The others go to each block in turn, in parts
    of bounded size.
    """
    rows = stored(rows.withColumns({"block": F.pmod(F.xxhash64("key"), "blocks"), "asks": F.lit(True)}), "line-dedup")
    near = stored(compare_lines(rows, "group", "block"), "line-dedup")
    left = near.where("not found").select("group", "key")
    parts = left.groupBy("group").agg(F.count("*").alias("n")).select("group", _blocks("n").alias("parts"))
    part = F.pmod(F.xxhash64("key", F.lit(1)), "parts")
    asking = (rows.join(left, ["group", "key"], "left_semi").join(parts, "group").withColumn("part", part)
              .withColumn("own", F.col("block")).drop("block").withColumn("block", _every("blocks")).where("block <> own"))
    asked = rows.join(parts, "group").withColumn("part", _every("parts")).withColumn("asks", F.lit(False))
    columns = ["group", "block", "part", "first", "key", "size", "at", "asks", "words"]
    far = compare_lines(asking.select(columns).union(asked.select(columns)), "group", "block", "part")
    return near.where("found").select("key").union(far.where("found").select("key"))


def similar_lines(posts: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """Keys of lines that are similar, but not equal, to an earlier line."""
    # The size is the same in all places of a line, so the least place holds the first word.
    groups = stored(find_partners(posts).groupBy("group", "key").agg(F.min("place").alias("place"))
                    .select("group", "key", F.shiftright("place", 32).alias("size"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("at")), "line-dedup")
    large = stored(groups.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_LINES)
                   .select("group", _blocks("n").alias("blocks")), "line-dedup")
    sets = find_sets(texts, groups.select("key").distinct()).join(firsts, "key")
    if large.isEmpty():
        return compare_lines(groups.join(sets, "key").withColumn("asks", F.lit(True)), "group").where("found").select("key").distinct()
    sets = stored(sets, "line-dedup")
    small = groups.join(large, "group", "left_anti").join(sets, "key").withColumn("asks", F.lit(True))
    return (compare_lines(small, "group").where("found").select("key")
            .union(compare_blocks(groups.join(large, "group").join(sets, "key"))).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, lines): the numbers, from 0, of the lines to remove from each document."""
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    count_bits = _bits(COUNTS_PER_DOCUMENT * docs.count(), COUNT_BITS)
    found = stored(find_lines(texts, count_bits), "line-dedup")
    lines = found.where("line is not null").drop("counts")
    counts = count_levels(found.where("line is null").select("key", "counts"), count_bits)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "line")
    firsts = stored(lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")), "line-dedup")
    similar = similar_lines(find_prefixes(texts, counts), firsts.select("key", "first"), texts).withColumn("similar", F.lit(True))
    drop = firsts.join(similar, "key", "left").where("n > 1 or similar")
    return (lines.join(drop, "key").where(F.col("similar").isNotNull() | (place > F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines")))


def dedup_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` without the lines that match a line before them, in the order of
    doc_id and line; ``removed`` names a further column for their number.

    A line is removed if an earlier one has the same words, in whatever order and
    number, or shares 0.8 or more of all words the two have. Lines end at a line
    feed; those without words stay.
    Rows with the same doc_id and text are one document, so repeated rows lose the
    same lines; rows without a doc_id come last. Null and empty texts
    stay as they are, and no document is dropped.
    """
    of, text_hash, lines = (unused(docs, x) for x in ("of", "text_hash", "lines"))
    drop = stored(repeated_lines(docs).toDF(of, text_hash, lines), "line-dedup")
    text = F.col("text").cast("string")
    wanted = wanted_keys(drop.select(F.xxhash64(of, text_hash).alias("key")))

    @F.arrow_udf("boolean")
    def may_change(keys: pa.Array) -> pa.Array:
        return pa.array(may_be_wanted(keys.to_numpy(), wanted))

    # Only documents that lose lines have to meet their line numbers; the others stay where they are.
    changes = may_change(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(text)))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(lines, at)), "\n")
    columns = [F.when(F.col(lines).isNull(), text).otherwise(kept).alias(c) if c == "text" else docs[c] for c in docs.columns]
    whole = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size(lines), F.lit(0)).cast("long").alias(removed))
        whole.append(F.lit(0).cast("long").alias(removed))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(of)) & (F.xxhash64(text) == F.col(text_hash))
    return docs.where(changes).join(drop, same, "left").select(*columns).union(docs.where(~changes).select(*whole))
