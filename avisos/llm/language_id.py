"""The language of texts, told by compression.

A sample of passages in each language is given to a compressor as its dictionary.
A text shares most character sequences with texts of its own language, so the
dictionary of that language makes it smallest. Texts are lower-cased, and compressed
whole in blocks, each block with the dictionary afresh: otherwise a long text would
soon be compressed by its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN = "und"
PASSAGES = 256  # sampled for each language
PASSAGE_CHARS = 400
MAX_LANGUAGES = 256  # with the most documents; bounds the dictionaries to some 50 MB
BLOCK_BYTES = 4_096
LEVEL = 5
MIN_MARGIN = 0.02  # share by which the best size must be below the second best


def sample_languages(docs: DataFrame) -> list[tuple[str, bytes]]:
    """(language, dictionary) by falling number of documents in ``docs`` (doc_id, text, lang).

    Reads a bounded number of passages, each from a random place of a random
    document. Rows without a language or without a letter are not used.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return []
    sizes = docs.sparkSession.createDataFrame(counts, "lang string, n long")
    # About twice as many as wanted, so that chance hardly ever leaves too few.
    draw = F.xxhash64("doc_id", "text")
    share = F.least(F.lit(1.0), F.lit(2.0 * PASSAGES) / F.col("n"))
    chosen = known.join(F.broadcast(sizes), "lang").where((F.shiftrightunsigned(draw, 11) / float(1 << 53)) < share)
    start = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1) + 1
    passages: dict[str, list[tuple[int, str]]] = {r.lang: [] for r in counts}
    for row in chosen.select("lang", draw.alias("draw"), F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage")).collect():
        passages[row.lang].append((row.draw, row.passage))
    return [(lang, "\n".join(text for _, text in sorted(found)[:PASSAGES]).lower().encode()) for lang, found in passages.items()]


def judge_text(text: str, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, float, float]:
    """The place of the compressor that makes ``text`` smallest (the first of equals),
    its score and the margin to the second best.

    The score falls from 1 to 1 / number of compressors as the sizes come together.
    """
    data = text.lower().encode()
    blocks = [data[k:k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
    ranked = sorted(sizes)
    margin = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else 1.0
    return sizes.index(ranked[0]), 1 / sum((ranked[0] / size) ** (1 / MIN_MARGIN) for size in sizes), margin


def identify(docs: DataFrame, languages: list[tuple[str, bytes]]) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and accepted of every row of ``docs`` (doc_id, text).

    lang_pred is the language that fits best. ``accepted`` is false where it leads by
    less than ``MIN_MARGIN``, as in very short or mixed texts: there the guess should
    not be relied on. A null text, one without a letter, and every text if there are no
    ``languages`` give "und", score 0 and not accepted. Repeated rows each give theirs.
    """
    names = [name for name, _ in languages]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for _, passages in languages:
            dictionary = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
        for batch in batches:
            found = []
            for value in batch.column("text"):
                text = value.as_py()
                if not compressors or not any(map(str.isalpha, text or "")):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                place, score, margin = judge_text(text, compressors)
                found.append((names[place], score, margin >= MIN_MARGIN))
            lang, score, accepted = map(list, zip(*found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean"))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``folds``, told by a checksum
    of its id. Documents without an id always are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))
