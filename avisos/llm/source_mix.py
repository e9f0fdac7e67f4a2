"""Mixing sources to target weights by pivotal rounding.

Every document of a source should be taken ``target / size of the source``
times. The whole part is taken as it is; what is left is a probability. Pairs of
documents then trade probability, measured in words, at random until one of the
two has none or all of it. A trade leaves the expected number of copies of each
document and the words taken from the source unchanged, so only the last
document of a source has to be rounded.

Documents are settled in blocks of a source. Each block leaves one undecided
document, and these form the blocks of the next level, until a source has one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from avisos.llm.columns import unused
from avisos.session import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_ROWS = 2_000
MAX_SOURCES = 100_000  # the sources are listed on the driver


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares the sum of ``sizes`` by weight. A share stops at ``most`` times its
    size; the excess goes to the others by weight, until none is above."""
    shares, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left = max(0.0, left - sum(shares[i] for i in full))
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Decides all documents of a block but one at most; ``share`` becomes 0 or 1.

    Where ``last`` is set the remaining one is decided too.
    """
    rows = rows.sort_values(["draw", "doc_id", "size"]).reset_index(drop=True)
    share, words, draw = rows["share"].to_numpy(float).copy(), rows["words"].to_numpy(float), rows["draw"].to_numpy()
    chance = (draw.astype(np.int64).view(np.uint64) >> np.uint64(11)) / 2.0 ** 53
    share[words == 0] = 0
    held = -1
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if held < 0:
            held = i
            continue
        up = min((1 - share[held]) * words[held], share[i] * words[i])
        down = min(share[held] * words[held], (1 - share[i]) * words[i])
        move = up if chance[i] * (up + down) < down else -down
        for k, gain in ((held, move), (i, -move)):
            value = share[k] + gain / words[k]
            share[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        undecided = [k for k in (held, i) if 0 < share[k] < 1]
        held = undecided[0] if undecided else -1
    if held >= 0 and rows["last"].iloc[0]:
        _round_last(share, words, rows["share"].to_numpy(float) > 0, held)
    return rows.assign(share=share)


def _round_last(share: np.ndarray, words: np.ndarray, open_: np.ndarray, held: int) -> None:
    """Rounds the last document. A long one may take the source far off its target,
    so other documents are turned over while that brings the words nearer."""
    over = (round(share[held]) - share[held]) * words[held]
    share[held] = round(share[held])
    while over:
        left = np.where(open_ & (share == (over > 0)), np.abs(abs(over) - words), np.inf)
        best = int(np.argmin(left))
        if left[best] >= abs(over):
            break
        over -= np.sign(over) * words[best]
        share[best] = 1 - share[best]


def source_targets(sized: DataFrame) -> DataFrame:
    """place, source, source_size and target of each source, null last.

    ``sized``: source, size. Fails if there are more than ``MAX_SOURCES``.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    found = sorted(found, key=lambda x: (x["source"] is None, x["source"] or ""))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))]
    targets = share_out([x["size"] for x in found], weights, MAX_REPEATS)
    return sized.sparkSession.createDataFrame(
        [(i, x["source"], x["size"], x["rows"], t) for i, (x, t) in enumerate(zip(found, targets))],
        "place int, source string, source_size long, source_rows long, target double")


def choose_copies(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target, copies for each distinct document
    of ``docs`` (doc_id, source, text), and ``rows``: how often it is there.

    Rows equal in doc_id, source and number of words are one document, taken or
    left together. Texts without words are never repeated or taken. The same
    rows give the same result, in any order and partitioning.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words(F.col("text")).alias("size")), "mix")
    sources = stored(source_targets(sized), "mix").withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
             .join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumns({"words": F.col("size") * F.col("rows"), "whole": F.floor(rate), "share": rate - F.floor(rate),
                           "blocks": F.ceil(F.col("source_rows") / BLOCK_ROWS)}))
    done = None
    level = 0
    while True:
        draw = F.xxhash64("doc_id", "size", F.lit(level))
        dealt = units.withColumns({"draw": draw, "last": F.col("blocks") <= 1,
                                   "block": F.pmod(F.xxhash64("doc_id", "size", F.lit(-1 - level)), F.greatest("blocks", F.lit(1)))})
        level_rows = stored(dealt.groupBy("place", "block").applyInPandas(settle, dealt.schema), "mix")
        decided = level_rows.where("share in (0, 1)")
        done = decided if done is None else done.union(decided)
        if not level_rows.where("not last").limit(1).count():
            break
        units = (level_rows.where("share not in (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") / BLOCK_ROWS))
                 .drop("draw", "last", "block"))
        level += 1
    return done.select("doc_id", "source", "size", "rows", "source_size", "target",
                       F.when(F.col("size") > 0, F.col("whole") + F.col("share")).otherwise(0).cast("long").alias("copies"))


def mix_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes of the
    document, repeats counted) of every row of ``docs``."""
    return (choose_copies(docs).select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as it is taken, with all
    its columns and the number of the copy, from 1."""
    copy = unused(docs, "copy")
    names = {c: unused(docs, f"mix_{c}") for c in ("doc_id", "source", "size", "copies")}
    # These rows are matched with all documents. They are narrow (a hash tells the sources of equal ids apart) and
    # written, so that Spark knows their size and shuffles the texts only if they are too many to be sent to all tasks.
    source = F.xxhash64(F.col("source").cast("string"))
    taken = choose_copies(docs).where("copies > 0").select("doc_id", source, F.col("size").cast("int"), F.col("copies").cast("int")).toDF(*names.values())
    taken = stored(taken, "mix")
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col(names["doc_id"])) & (source == F.col(names["source"]))
            & (count_words(F.col("text")) == F.col(names["size"])))
    return (docs.join(taken, same).select(*[docs[c] for c in docs.columns],
                                          F.explode(F.sequence(F.lit(1).cast("long"), F.col(names["copies"]).cast("long"))).alias(copy)))
