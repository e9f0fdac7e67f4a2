"""Relational TF-IDF features of notification texts.

Blocks: word 1-2-grams (tokens are maximal runs of 2+ word characters) and
character 3-5-grams inside space-padded words, both over the normalised text,
plus a one-hot app category. Weights are sublinear tf ``1 + ln tf`` times the
smoothed idf ``ln((1 + N)/(1 + df)) + 1``, L2-normalised per document and
block; terms need a document frequency of at least 2.

Terms are counted inside a document's row. Whole tables of texts are weighted by
:func:`weigh_texts`, which moves texts and distinct terms between tasks, but never
a row per document and term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from avisos.functions.terms import BLOCKS, count_terms, distinct_terms, document_frequencies, score_terms, strongest_terms, weigh_terms
from avisos.functions.text import normalize_text
from avisos.session import stored

MIN_DF = 2
CHARS_PER_PART = 4_000_000
CHARS_PER_TASK = 500_000  # less isn't worth a task
UNKNOWN_APP = "unknown"


def number_rows(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Adds ``name``: 1-based row number in ``order_cols`` order, computed
    without a window over the rows. They are range-partitioned and sorted, and
    each partition's size gives the offset of the next one."""
    # Range bounds come from a sample, so two evaluations may place a row in
    # different partitions. The sizes and the numbers below must see the same
    # placement: write it once to the shared folder. The id has the partition
    # above its lower 33 bits, and the place in the partition in these.
    ranged = stored(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, (F.col("_off") + place + 1).cast("bigint")).drop("_part", "_off", "_at")


def documents(examples: DataFrame) -> DataFrame:
    """Each example its own document, numbered by (id, text); adds ``norm``."""
    docs = number_rows(examples, ["id", "text"], "doc")
    return docs.withColumn("norm", normalize_text("text"))


def _counted(docs: DataFrame, keys: tuple[str, ...], block: str) -> DataFrame:
    return docs.select(*keys, F.inline(count_terms[block]("norm")))


def word_ngrams(docs: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """(keys, term, tf) of word 1-2-grams of ``norm``, for one row per key."""
    return _counted(docs, keys, "word")


def char_ngrams(docs: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """(keys, term, tf) of character 3-5-grams inside space-padded words, for one row per key."""
    return _counted(docs, keys, "char")


def block_terms(docs: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """(keys, block, term, tf) of both text blocks."""
    return (word_ngrams(docs, keys).withColumn("block", F.lit("word"))
            .unionByName(char_ngrams(docs, keys).withColumn("block", F.lit("char"))))


def smooth_idf(n_docs: Column, df: Column) -> Column:
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def term_weight(tf: Column, idf: Column) -> Column:
    """Sublinear tf · idf, before the norm."""
    return (F.lit(1.0) + F.log(tf.cast("double"))) * idf


def doc_freq(terms: DataFrame, n_docs: int, min_df: int = MIN_DF) -> DataFrame:
    """(block, term, df, idf) of terms in at least ``min_df`` documents."""
    return _frequent(terms.groupBy("block", "term").agg(F.count(F.lit(1)).alias("df")), n_docs, min_df)


def text_freq(docs: DataFrame, n_docs: int, min_df: int = MIN_DF) -> DataFrame:
    """:func:`doc_freq` of the texts ``norm``, which are counted in their tasks."""
    counted = docs.select("norm").mapInArrow(document_frequencies, "block string, term string, df bigint")
    return _frequent(counted.groupBy("block", "term").agg(F.sum("df").alias("df")), n_docs, min_df)


def _frequent(df: DataFrame, n_docs: int, min_df: int) -> DataFrame:
    return df.where(F.col("df") >= min_df).withColumn("idf", smooth_idf(F.lit(float(n_docs)), F.col("df")))


class TooFewTerms(RuntimeError):
    """The texts share no terms, so nothing can be learned from them."""


def require_terms(vocab: DataFrame) -> None:
    """Stops when a block keeps no term after the document-frequency cut."""
    kept = {r["block"] for r in vocab.select("block").distinct().collect()}
    for block in ("word", "char"):
        if block not in kept:
            raise TooFewTerms(f"after pruning, no {block} terms remain; more training text is needed")


def tfidf(terms: DataFrame, vocab: DataFrame, keys: tuple[str, ...] = ("doc",)) -> DataFrame:
    """(keys, block, term, weight): sublinear tf · idf, L2 per key and block.
    Terms outside the vocabulary are dropped before the norm."""
    joined = terms.join(vocab.select("block", "term", "idf"), ["block", "term"])
    raw = joined.withColumn("raw", term_weight(F.col("tf"), F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys, "block")))
    return raw.select(*keys, "block", "term", (F.col("raw") / norm).alias("weight"))


def app_category(app_name: Column) -> Column:
    """App category: null or '' → 'unknown', otherwise as written."""
    return F.when(app_name.isNull() | (app_name == ""), F.lit(UNKNOWN_APP)).otherwise(app_name)


def app_categories(examples: DataFrame) -> DataFrame:
    """(category, app_index): distinct training categories by code point, 0-based."""
    cats = examples.select(app_category(F.col("app_name")).alias("category")).distinct()
    return number_rows(cats, ["category"], "app_index").withColumn(
        "app_index", (F.col("app_index") - 1).cast("int"))


def feature_index(vocab: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """Global feature index: word terms, then char terms (each by code point),
    then app categories. Returns ((block, term, index), number of features)."""
    word = number_rows(vocab.where(F.col("block") == "word").select("block", "term"), ["term"], "_i")
    char = number_rows(vocab.where(F.col("block") == "char").select("block", "term"), ["term"], "_i")
    n_word = vocab.where(F.col("block") == "word").count()
    n_char = vocab.where(F.col("block") == "char").count()
    n_app = categories.count()
    index = (word.select("block", "term", (F.col("_i") - 1).alias("index"))
             .unionByName(char.select("block", "term", (F.col("_i") - 1 + n_word).alias("index")))
             .unionByName(categories.select(F.lit("app").alias("block"), F.col("category").alias("term"),
                                            (F.col("app_index") + n_word + n_char).cast("bigint").alias("index"))))
    return index.withColumn("index", F.col("index").cast("int")), int(n_word + n_char + n_app)


def _with_their_terms(texts: DataFrame, terms: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...], blocks: tuple[str, ...], function, schema: str) -> DataFrame:
    """``function`` of each part of ``texts`` (keys, norm, app_name) and of those ``terms``
    (block, term, idf, ``columns``) that the part contains.

    Parts have a bounded size, so no task holds all texts or all terms. Keys must tell
    most rows apart, as they deal the texts out.
    """
    rows = texts.select(*(k for k in keys if k != "norm"), "norm", app_category(F.col("app_name")).alias("category"))
    chars = rows.agg(F.sum(F.length("norm") + 1)).first()[0] or 1
    parts = max(-(-chars // CHARS_PER_PART), min(-(-chars // CHARS_PER_TASK), texts.sparkSession.sparkContext.defaultParallelism))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).groupBy("part")
    # Both uses of the texts need the same columns, so that they are shuffled once.
    found = rows.applyInArrow(distinct_terms(blocks), "part int, block string, term string")
    known = found.join(terms.select("block", "term", "idf", *(c for c in columns if c not in ("block", "term"))), ["block", "term"])
    return rows.cogroup(known.groupBy("part")).applyInArrow(function, schema)


def _types(df: DataFrame, columns: tuple[str, ...], form: str = "{}") -> str:
    return "".join(f"`{c}` {form.format(df.schema[c].dataType.simpleString())}, " for c in columns)


def weigh_texts(texts: DataFrame, terms: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...], blocks: tuple[str, ...] = BLOCKS) -> DataFrame:
    """The weights of :func:`tfidf`, with the terms of a text kept in its row: (keys,
    ``columns``, weight), where all but the keys are arrays with an entry per known term
    of the text, ordered by ``columns``.

    ``texts`` has the keys, ``norm`` and ``app_name``. ``terms`` has block (one of
    ``blocks``), term, idf and ``columns``; its 'app' terms are app categories, which weigh 1.
    """
    schema = _types(texts, keys) + _types(terms, columns, "array<{}>") + "weight array<double>"
    return _with_their_terms(texts, terms, keys, columns, blocks, weigh_terms(keys, columns), schema)


def score_texts(texts: DataFrame, terms: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys, z): the sum over the ``terms`` of a text of its weight, see
    :func:`weigh_texts`, times ``beta``."""
    return _with_their_terms(texts, terms, keys, ("beta",), BLOCKS, score_terms(keys), _types(texts, keys) + "z double")


def strongest_parts(texts: DataFrame, terms: DataFrame, keys: tuple[str, ...], k: int) -> DataFrame:
    """(keys, position, block, term, contribution, z): the ``k`` largest parts of the sum of
    :func:`score_texts`, whatever their sign. Equal ones are ordered by block and term."""
    return _with_their_terms(texts, terms, keys, ("beta",), BLOCKS, strongest_terms(keys, k),
                             _types(texts, keys) + "position int, block string, term string, contribution double, z double")
