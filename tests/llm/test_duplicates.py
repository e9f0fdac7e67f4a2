"""Near-duplicate documents and lines, and benchmark leaks, against brute force."""

import random

import numpy as np
import pytest
import xxhash

from avisos.llm import benchmark_leaks, line_dedup, simhash_groups
from avisos.llm.components import components

DOCS = "doc_id long, text string"


def words_of(text):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()


def made_up_text(seed, size):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, slightly changed copies, blank, short and long ones."""
    base = [made_up_text(k, 300) for k in range(12)]
    changed = [f"{t} tail{k}" for k, t in enumerate(base[:6])]
    return base + changed + base[:3] + ["", None, " \n\t ", "one", "Two words", made_up_text(99, 30_000), "é ÉÉ  e"]


def simhash(text, length=3):
    words = words_of(text)
    shingles = [b" ".join(words[k:k + length]) for k in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(codes, distance):
    least = list(range(len(codes)))
    for _ in codes:
        before = list(least)
        for a, x in enumerate(codes):
            least[a] = min(least[b] for b, y in enumerate(codes) if (x ^ y).bit_count() <= distance)
        if before == least:
            return least


def test_groups_equal_brute_force(spark, texts):
    rows = simhash_groups.group_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    codes = [simhash(t) for t in texts]
    least = least_reachable(codes, 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        k: (f"{code:016x}", least[k]) for k, code in enumerate(codes)}


def test_sharded_search_links_the_same_groups():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    near = seeds[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    codes = np.unique(np.concatenate((seeds, near)))
    points, radii = simhash_groups.grow_tree(codes, 3)
    shard, placed, home = simhash_groups.place(codes, np.ones(len(codes), bool), points, radii, 2)
    links = [simhash_groups.link(placed[shard == k], home[shard == k], 2) for k in range(8)]
    a, b = (np.searchsorted(codes, np.concatenate(x)) for x in zip(*links))
    x, y = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= 2)
    assert home.sum() == len(codes)
    assert np.array_equal(simhash_groups._roots(len(codes), a, b), simhash_groups._roots(len(codes), x, y))


def test_keep_one_handles_repeats_nulls_and_other_columns(spark):
    text = made_up_text(1, 80)
    docs = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (1, text, "b"), (None, text, "c"), (9, None, "d")],
                                 "doc_id long, text string, component_id string")
    kept = simhash_groups.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in kept.collect()))) == ["(1, 'b')", "(9, 'd')", "(None, 'c')"]


def test_keep_one_tells_texts_with_the_same_id_apart(spark):
    a, b, c = (made_up_text(k, 80) for k in range(3))
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (5, c), (5, c), (6, c)], DOCS)
    assert sorted(map(tuple, simhash_groups.keep_one(docs).collect())) == sorted([(1, a), (5, b), (5, c)])


def test_components_of_a_chain_a_loop_and_nothing(spark):
    chain = [(k, k + 1) for k in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, 30: 30, 31: 30, 32: 30}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def changed(text, count, seed):
    words, rng = text.split(), random.Random(seed)
    for k in rng.sample(range(len(words)), count):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


def test_lines_equal_brute_force(spark):
    long = made_up_text(5, 40)
    near, far = long.rsplit(" ", 2)[0] + " other end", " ".join(reversed(long.split()))
    texts = [f"{long}\nshort line\n{far}", f"{near}\nshort line\n\n{long}", None, "", f"{far}\n{made_up_text(6, 5)}", made_up_text(6, 5)]
    texts += ["Copyright 2023 Example Media Group all rights reserved worldwide today", "Copyright 2024 Example Media Group all rights reserved worldwide today"]
    # Lines of many sizes, each with variants on both sides of the least similarity, and one that loses words.
    for size in (5, 8, 9, 10, 18, 27, 60, 200, 900):
        line = made_up_text(300 + size, size)
        texts += [line] + [changed(line, n, n) for n in {1, size // 10, size // 9 + 1, size // 5}] + [" ".join(line.split()[:-(size // 5)])]
    texts += ["\n".join(made_up_text(500 + 10 * k + j, 12) for j in range(10)) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    seen, expected = [], {}
    for doc, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            own = set(line.split())
            if not own or not any(len(own & x) >= 0.8 * len(own | x) for x in seen):
                kept.append(line)
            seen += [own] if own else []
        expected[doc] = None if text is None else "\n".join(kept)
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, "lines").collect()}
    assert found == expected
    assert found[1] == ""


@pytest.mark.parametrize("doc_id", [None, 3])
def test_lines_of_different_texts_with_one_id(spark, doc_id):
    texts = ["one of a kind\nsaid twice", "another kind\nsaid twice", "said twice\nthe last kind"]
    docs = spark.createDataFrame([(doc_id, x) for x in texts], DOCS)
    found = [r.text for r in line_dedup.dedup_lines(docs).collect()]
    assert sorted("\n".join(found).split("\n")) == ["another kind", "one of a kind", "said twice", "the last kind"]


@pytest.fixture
def largest_cells(monkeypatch):
    """The number of lines in the largest cell of each comparison of lines."""
    found, compare = [], line_dedup.compare_lines

    def counted(rows, *cell):
        found.append(max([r["count"] for r in rows.groupBy(*cell).count().collect()], default=0))
        return compare(rows, *cell)

    monkeypatch.setattr(line_dedup, "compare_lines", counted)
    return found


def test_large_groups_of_lines_are_compared_in_blocks(spark, monkeypatch, largest_cells):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 8)
    start, rng = made_up_text(7, 9), random.Random(4)
    lines = [f"{start} {made_up_text(8, 30)} {k}" for k in range(40)]  # variants of one line
    lines += [f"{start} {made_up_text(200 + k // 2, 8)} {k}" for k in range(60)]  # pairs that share their start with all
    rng.shuffle(lines)
    sets = [set(x.split()) for x in lines]
    expected = {k for k, own in enumerate(sets) if any(len(own & x) >= 0.8 * len(own | x) for x in sets[:k])}
    docs = spark.createDataFrame([*enumerate(lines)], DOCS)
    assert {r.doc_id for r in line_dedup.dedup_lines(docs).where("text = ''").collect()} == expected
    assert len(largest_cells) == 3 and max(largest_cells) <= 40


def test_lines_repeated_in_several_tasks_stay_in_their_groups(spark, largest_cells):
    pairs = [f"{made_up_text(k, 30)} {end}" for k in range(10) for end in ("one", "two")]
    docs = spark.createDataFrame([(k, "\n".join(pairs)) for k in range(2)], DOCS).repartitionByRange(2, "doc_id")
    assert line_dedup.dedup_lines(docs, "lines").agg({"lines": "sum"}).first()[0] == 30
    assert largest_cells == [2]


def test_short_lines_take_half_the_bits_and_still_match_long_ones(spark):
    words = [f"w{k}" for k in range(line_dedup.SHORT_LINE + 3)]
    lines = [" ".join(words), " ".join(words[:-5]), " ".join(words[:9])]
    docs = spark.createDataFrame([*enumerate(lines)], DOCS)
    posts = line_dedup.find_prefixes(docs, np.ones(1 << 16, np.uint8)).selectExpr("post >> 12 & 4095 size", "more_flips <> 0 more", "place").distinct()
    assert {tuple(r) for r in posts.collect()} == {(35, True, 0), (30, False, 0), (9, False, 0)}
    assert [r.doc_id for r in line_dedup.dedup_lines(docs).where("text = ''").collect()] == [1]


def test_places_in_lines_of_any_size():
    codes, size, at = np.array([~np.uint64(0), 1 << 40, 5], np.uint64), np.array([4095, 4096, 1 << 20]), np.array([800, 0, 70_000])
    word, place = line_dedup.unpack_places(*(x.view(np.int64) for x in line_dedup.pack_places(codes, size, at)))
    assert word.tolist() == [(1 << 40) - 1, 1 << 16, 0]
    assert (place >> 32).tolist() == size.tolist() and (place & 0xFFFFFFFF).tolist() == at.tolist()


def test_lines_of_an_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e\na b c d e", 7)], "doc_id long, text string, lines int")
    assert [tuple(r) for r in line_dedup.dedup_lines(docs).collect()] == [(1, "a b c d e", 7)]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    items = [(k, made_up_text(100 + k, 20 + 3 * k)) for k in range(8)] + [(20, "only three words"), (21, None), (22, "")]
    texts = [made_up_text(k, 200) for k in range(8)]
    hidden = [f"{t}\n{items[k][1].upper().replace(' ', '  ')} {t}" for k, t in enumerate(texts)]
    cut = " ".join(items[7][1].split()[2:])  # two words short: still similar
    broken = " ".join(w if k % 4 else "x" for k, w in enumerate(items[6][1].split()))
    docs = spark.createDataFrame([*enumerate(hidden + texts + [f"{texts[0]} {cut} {texts[1]}", broken, "Only THREE words", None, ""])], DOCS)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, table).collect()}
    assert found == {(k, k) for k in range(8)} | {(16, 7), (18, 20)}
    clean = benchmark_leaks.drop_leaking(docs, table)
    assert {r.doc_id for r in clean.collect()} == set(range(21)) - {d for d, _ in found}
    assert benchmark_leaks.find_leaks(docs, table.limit(0)).count() == 0


def test_a_document_shorter_than_the_item_is_a_leak(spark):
    words = made_up_text(3, 58).split()
    texts = [" ".join(words[:-1]), " ".join(words[5:]), " ".join(words[:30]), " ".join(words[:3])]
    docs, table = spark.createDataFrame([*enumerate(texts)], DOCS), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, r.similarity) for r in benchmark_leaks.find_leaks(docs, table).collect()}
    assert found == {0: (0, 57, 53 / 54), 1: (0, 53, 49 / 54)}
    assert {r.doc_id for r in benchmark_leaks.drop_leaking(docs, table).collect()} == {2, 3}


def test_every_fingerprint_within_the_radius_is_found():
    rng = np.random.default_rng(1)
    index = benchmark_leaks.build_index([(k, made_up_text(k, 30)) for k in range(40)])
    items = index.by_size[26]
    for code in items.codes:
        flips = rng.permutation(64)[:benchmark_leaks.RADIUS]
        other = code ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
        assert set(items.near(other)) == set(np.flatnonzero(np.bitwise_count(items.codes ^ other) <= benchmark_leaks.RADIUS))
