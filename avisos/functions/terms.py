"""Terms of normalised texts, counted and weighted inside the tasks.

A text of 80 characters has some 300 terms, so a table of texts and their terms is far
larger than the texts. These functions keep the terms of a text in its row: only texts,
and each distinct term of a group of texts, pass between tasks.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

try:
    from pyspark import cloudpickle

    # Ship this module's code with the functions so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

CHAR_MIN, CHAR_MAX = 3, 5
TEXTS_AT_ONCE = 2_000
ENTRIES_AT_ONCE = 2_000_000
TERMS_AT_ONCE = 1_000_000
BLOCKS = ("word", "char", "app")
COUNTS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))

_TOKEN = re.compile(r"\w{2,}")


def word_terms(norm: str) -> list[str]:
    """Runs of two or more word characters, then each two that follow each other."""
    tokens = _TOKEN.findall(norm)
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def word_grams(word: str) -> list[str]:
    """All substrings of 3 to 5 characters of ``word`` with a space on each side."""
    p = f" {word} "
    return [p[i:i + n] for n in range(CHAR_MIN, min(CHAR_MAX, len(p)) + 1) for i in range(len(p) - n + 1)]


def words_of(norm: str) -> list[str]:
    return [word for word in norm.split(" ") if word]


# How a text is cut into pieces, and the terms of a piece.
TERMS = {"word": (lambda norm: [norm], word_terms), "char": (words_of, word_grams)}


def _counter(block: str):
    pieces_of, terms_of = TERMS[block]

    def count(norms: list[str | None]) -> pa.Array:
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        seen: dict[str, list[int]] = {}
        places, ends = [], [0]
        for norm in norms:
            for piece in pieces_of(norm or ""):
                if piece not in seen:
                    seen[piece] = [number[t] for t in terms_of(piece)]
                places += seen[piece]
            ends.append(len(places))
        text = np.repeat(np.arange(len(norms)), np.diff(ends))
        entry, tf = np.unique(text * max(len(number), 1) + np.array(places, np.int64), return_counts=True)
        text, place = np.divmod(entry, max(len(number), 1))
        rows = pa.StructArray.from_arrays([pa.array(list(number), pa.string()).take(pa.array(place)), pa.array(tf, pa.int64())], ["term", "tf"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(norms) + 1)).astype(np.int32)), rows)

    @arrow_udf(COUNTS)
    def counted(norms: pa.Array) -> pa.Array:
        return pa.concat_arrays([count(norms[k:k + TEXTS_AT_ONCE].to_pylist()) for k in range(0, max(len(norms), 1), TEXTS_AT_ONCE)])

    return counted


count_terms = {block: _counter(block) for block in TERMS}


def document_frequencies(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, term, df): how many of the texts ``norm`` hold a term. A term comes again when
    more than ``TERMS_AT_ONCE`` are known, so its numbers are still to be added up."""
    number: dict[str, defaultdict[str, int]] = {}
    seen: dict[str, dict[str, list[int]]] = {}
    counts: dict[str, np.ndarray] = {}

    def start() -> None:
        for block in TERMS:
            number[block] = defaultdict()
            number[block].default_factory = number[block].__len__
            seen[block], counts[block] = {}, np.zeros(0, np.int64)

    def found() -> Iterator[pa.RecordBatch]:
        for block, df in counts.items():
            yield pa.record_batch({"block": pa.array([block] * len(df), pa.string()), "term": pa.array(list(number[block]), pa.string()), "df": pa.array(df, pa.int64())})

    start()
    for table in tables:
        texts = Counter(norm or "" for norm in table["norm"].to_pylist())
        times = np.array(list(texts.values()), np.int64)
        for block, (pieces_of, terms_of) in TERMS.items():
            known, numbers = seen[block], number[block]
            places, sizes = [], []
            for norm in texts:
                before = len(places)
                for piece in pieces_of(norm):
                    if block == "word":
                        places += [numbers[t] for t in terms_of(piece)]
                        continue
                    if piece not in known:
                        known[piece] = [numbers[t] for t in terms_of(piece)]
                    places += known[piece]
                sizes.append(len(places) - before)
            width = max(len(numbers), 1)
            text, place = np.divmod(np.unique(np.repeat(np.arange(len(sizes)), sizes) * width + np.array(places, np.int64)), width)
            df = np.bincount(place, times[text], len(numbers)).astype(np.int64)
            df[:len(counts[block])] += counts[block]
            counts[block] = df
        if sum(map(len, number.values())) > TERMS_AT_ONCE:
            yield from found()
            start()
    yield from found()


def distinct_terms(blocks: tuple[str, ...]):
    """A function of a part of the texts (part, norm, category): each of its terms in ``blocks`` once."""
    def distinct(texts: pa.Table) -> pa.Table:
        norms = set(texts["norm"].to_pylist()) - {None}
        found = {"word": lambda: {t for norm in norms for t in word_terms(norm)},
                 "char": lambda: {t for word in {w for norm in norms for w in words_of(norm)} for t in word_grams(word)},
                 "app": lambda: set(texts["category"].to_pylist()) - {None}}
        terms = {block: list(found[block]()) for block in blocks}
        names = np.repeat(blocks, [len(terms[block]) for block in blocks])
        return pa.table({"part": pa.array(np.full(len(names), texts["part"][0].as_py()), pa.int32()),
                         "block": pa.array(names.tolist(), pa.string()), "term": pa.array([t for block in blocks for t in terms[block]], pa.string())})

    return distinct


def _entries(texts: list[tuple[str | None, str]], at: dict[str, dict[str, int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, text, place) of the known terms, repeats included, for some texts at a time."""
    grams: dict[str, list[int]] = {}
    word, char, app = (at[block] for block in BLOCKS)
    sizes, places = [], []
    for norm, category in texts:
        before = len(places)
        if word:
            places += [word[t] for t in word_terms(norm or "") if t in word]
        if char:
            for w in words_of(norm or ""):
                if w not in grams:
                    grams[w] = [char[t] for t in word_grams(w) if t in char]
                places += grams[w]
        if category in app:
            places.append(app[category])
        sizes.append(len(places) - before)
        if len(places) >= ENTRIES_AT_ONCE:
            yield len(sizes), np.repeat(np.arange(len(sizes)), sizes), np.array(places, np.int64)
            sizes, places = [], []
    if sizes:
        yield len(sizes), np.repeat(np.arange(len(sizes)), sizes), np.array(places, np.int64)


def _weights(texts: list[tuple[str | None, str]], known: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of texts, text, place in ``known``, weight) of each term of some texts at a
    time, ordered by text and place."""
    at: dict[str, dict[str, int]] = {block: {} for block in BLOCKS}
    blocks = known["block"].to_pylist()
    for place, (block, term) in enumerate(zip(blocks, known["term"].to_pylist())):
        at[block][term] = place
    kind = np.array([BLOCKS.index(block) for block in blocks], np.int64)
    idf = known["idf"].to_numpy()
    for size, text, place in _entries(texts, at):
        entry, tf = np.unique(text * max(len(known), 1) + place, return_counts=True)
        text, place = np.divmod(entry, max(len(known), 1))
        raw = (1.0 + np.log(tf)) * idf[place]
        unit = text * len(BLOCKS) + kind[place]
        yield size, text, place, raw / np.sqrt(np.bincount(unit, raw * raw))[unit]


def _copies(texts: pa.Table) -> tuple[list[tuple[str | None, str]], np.ndarray]:
    """The different (norm, category) of ``texts``, and which of them each text has."""
    number: dict[tuple[str | None, str], int] = {}
    which = [number.setdefault(pair, len(number)) for pair in zip(texts["norm"].to_pylist(), texts["category"].to_pylist())]
    return list(number), np.array(which, np.int64)


def weigh_terms(keys: tuple[str, ...], columns: tuple[str, ...]):
    """A function of a part of the texts and of their known terms (block, term, idf and
    ``columns``): the keys of each text with, as lists, ``columns`` and the weight of its terms."""
    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([(c, "ascending") for c in columns])
        distinct, which = _copies(texts)
        parts: dict[str, list[pa.Array]] = {c: [] for c in (*columns, "weight")}
        for size, text, place, weight in _weights(distinct, known):
            ends = pa.array(np.searchsorted(text, np.arange(size + 1)).astype(np.int32))
            taken = known.select(columns).take(pa.array(place)).combine_chunks()
            for c in columns:
                parts[c].append(pa.ListArray.from_arrays(ends, pa.concat_arrays(taken[c].chunks) if taken[c].num_chunks else pa.array([], taken[c].type)))
            parts["weight"].append(pa.ListArray.from_arrays(ends, pa.array(weight, pa.float64())))
        lists = pa.table({c: pa.chunked_array(chunks) for c, chunks in parts.items()})
        if len(distinct) < len(which):
            lists = pa.concat_tables(lists.take(pa.array(which[k:k + TEXTS_AT_ONCE])) for k in range(0, len(which), TEXTS_AT_ONCE))
        return pa.table({**{k: texts[k] for k in keys}, **{c: lists[c] for c in lists.column_names}})

    return weigh


def score_terms(keys: tuple[str, ...]):
    """A function of a part of the texts and of their known terms (block, term, idf, beta):
    the keys of each text and ``z``, the sum of weight times beta over its terms."""
    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([("block", "ascending"), ("term", "ascending")])
        beta = known["beta"].to_numpy()
        distinct, which = _copies(texts)
        z = np.concatenate([np.bincount(text, weight * beta[place], size) for size, text, place, weight in _weights(distinct, known)])
        return pa.table({**{k: texts[k] for k in keys}, "z": pa.array(z[which], pa.float64())})

    return score


def strongest_terms(keys: tuple[str, ...], k: int):
    """A function of a part of the texts and of their known terms (block, term, idf, beta): a
    row for each of the ``k`` terms of a text whose weight times beta is farthest from 0, with
    the keys, its position from 1, block, term, that contribution, and ``z`` of the text."""
    def strongest(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([("block", "ascending"), ("term", "ascending")])
        beta = known["beta"].to_numpy()
        distinct, which = _copies(texts)
        sums, sizes, places, moves = [], [], [], []
        for size, text, place, weight in _weights(distinct, known):
            moved = weight * beta[place]
            sums.append(np.bincount(text, moved, size))
            text, place, moved = (x[moved != 0] for x in (text, place, moved))
            order = np.lexsort((place, -np.abs(moved), text))
            text = text[order]
            kept = np.arange(len(text)) - np.searchsorted(text, text) < k
            sizes.append(np.bincount(text[kept], minlength=size))
            places.append(place[order][kept])
            moves.append(moved[order][kept])
        z, size, place, moved = (np.concatenate(x) for x in (sums, sizes, places, moves))
        # The rows of a text are those of its wording.
        rows = size[which]
        position = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
        row = np.repeat((np.cumsum(size) - size)[which], rows) + position
        texts = texts.select(keys).take(pa.array(np.repeat(np.arange(len(which)), rows)))
        terms = known.select(["block", "term"]).take(pa.array(place[row]))
        return pa.table({**{c: texts[c] for c in keys}, "position": pa.array(position + 1, pa.int32()), "block": terms["block"], "term": terms["term"],
                         "contribution": pa.array(moved[row], pa.float64()), "z": pa.array(np.repeat(z[which], rows), pa.float64())})

    return strongest
