"""Scoring texts against a user-supplied weighted keyword table.

Entries are normalised like the texts; an entry counts once per text when it
occurs as a substring of the space-padded normalised text.

All entries are sought at once by an Aho-Corasick automaton, in one pass over each
text, however many or long they are. A dictionary too large for one automaton in a
task's memory is split into parts, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from avisos.functions.text import normalize_text, padded
from avisos.session import stored

PART_CHARS = 1_000_000  # characters of entries in an automaton; each takes some 40 bytes in a task


def dictionary_entries(weights: DataFrame) -> DataFrame:
    """(dictionary, keyword, weight): normalised, non-empty, largest weight of
    entries equal after normalisation."""
    norm = weights.where(F.col("weight").isNotNull()).withColumn("keyword", normalize_text("keyword"))
    return (norm.where(F.col("keyword") != "").groupBy("dictionary", "keyword")
            .agg(F.max("weight").cast("bigint").alias("weight")))


def _score(texts: DataFrame, entries: list[tuple[str, str, int]]) -> DataFrame:
    """(row, id, dictionary, score, hits) by ``entries`` (keyword, dictionary, weight)."""
    weighted: dict[str, dict[str, int]] = {}
    for keyword, dictionary, weight in entries:
        weighted.setdefault(keyword, {})[dictionary] = weight

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for keyword in weighted:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("t")):
                totals: dict[str, list[int]] = {}
                for keyword in {keyword for _, keyword in automaton.iter(text.as_py())} if weighted else ():
                    for dictionary, weight in weighted[keyword].items():
                        total = totals.setdefault(dictionary, [0, 0])
                        total[0] += weight
                        total[1] += 1
                rows += [row] * len(totals)
                found += [(dictionary, *total) for dictionary, total in totals.items()]
            at = pa.array(rows, pa.int64())
            names, scores, hits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("row").take(at), batch.column("id").take(at), pa.array(names, pa.string()),
                                              pa.array(scores, pa.int64()), pa.array(hits, pa.int64())], ["row", "id", "dictionary", "score", "hits"])

    return texts.mapInArrow(run, "row long, id long, dictionary string, score long, hits long")


def keyword_join(texts: DataFrame, weights: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """(row, id, dictionary, score, hits) for every text row (``row`` unique,
    ``id``, ``text``) and dictionary with at least one occurring entry."""
    entries = stored(dictionary_entries(weights), "keywords")
    chars = entries.agg(F.sum(F.length("keyword"))).first()[0] or 0
    texts = texts.select(F.col("row").cast("long"), F.col("id").cast("long"), padded(normalize_text("text")).alias("t"))
    parts = -(-chars // part_chars)
    if parts == 0:
        return _score(texts.limit(0), [])
    of_part = F.pmod(F.xxhash64("keyword"), F.lit(parts))
    scored = [_score(texts, [tuple(r) for r in entries.where(of_part == k).select("keyword", "dictionary", "weight").collect()])
              for k in range(parts)]
    if parts == 1:
        return scored[0]
    found = scored[0]
    for part in scored[1:]:
        found = found.union(part)
    return found.groupBy("row", "id", "dictionary").agg(F.sum("score").alias("score"), F.sum("hits").alias("hits"))
