"""Quality rules whose cutoffs limit the false rejection of good documents.

Fixed base rules reject very short and very repetitive texts. Beyond them each
document gets a severity from its shares of symbols, capitals, repeated lines
and repeated word windows. Per stratum (language) a cutoff of the severity is
chosen on labelled documents: only cutoffs are eligible for which an exact
binomial test, corrected for the number of strata and cutoffs tried, shows that
at most ``MAX_FALSE_REJECTION`` of the good documents lie above. Of these the
one that best parts bad from good documents is used. A stratum with too few
labels to show this for any cutoff, or where none has a larger share of the bad
documents above it than of the good, rejects nothing beyond the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from avisos.llm.columns import unused, with_once, word_array
from avisos.session import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR_RATE = 0.05  # chance that any cutoff breaks the limit, over all strata
# A share equal to its scale gives severity 1.
SCALES = {"n_symbols": 0.1, "n_capitals": 0.3, "n_repeat_words": 0.5, "n_dup_lines": 0.5}
CUTOFFS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.25, 1.5, 2.0, 3.0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice."""
    windows = F.slice(F.transform(words, lambda word, at: F.struct(
        F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("code"), at.alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def again(ordered: Column) -> Column:
        same = lambda item, other: F.coalesce(F.get(ordered, other)["code"] == item["code"], F.lit(False))
        places = F.transform(F.filter(ordered, lambda item, at: same(item, at - 1) | same(item, at + 1)),
                             lambda item: item["at"])
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        # Windows start at these places in order; overlapping ones count each word once.
        return F.aggregate(F.array_sort(places), start, lambda sums, at: F.struct(
            (sums["n"] + F.least(F.lit(3), at - sums["last"])).alias("n"), at.alias("last")), lambda sums: sums["n"])

    return F.get(F.transform(F.array(F.array_sort(windows)), again), F.lit(0))


def measure(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of the counts the rules use."""
    words = unused(docs, "words")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines_twice = F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(content) - F.regexp_count(content, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines_twice.cast("long").alias("n_dup_lines"),
        _repeat_words(F.col(words)).cast("long").alias("n_repeat_words"),
        F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(content, F.lit("\n")).cast("long").alias("n_breaks"))
    return with_once(with_once(docs, words, word_array(F.col(text).cast("string"))), name, counts).drop(words)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def severity(counts: Column) -> Column:
    """The largest share in units of its scale; 0 for a text without words."""
    per = {"n_symbols": "word_chars", "n_capitals": "word_chars", "n_repeat_words": "n_words"}
    total = lambda name: counts[per[name]] if name in per else counts["n_breaks"] + 1
    return F.greatest(*[F.coalesce(F.try_divide(counts[name], total(name) * scale), F.lit(0.0))
                        for name, scale in SCALES.items()])


def _chance_of_fewer(rejected: Column, good: Column, share: float) -> Column:
    """P(X <= rejected) for X binomial with ``good`` trials of chance ``share``,
    summed in logarithms so that no trial count underflows."""
    odds = F.lit(share / (1 - share))
    first = good * F.log(F.lit(1 - share))

    def add(sums: Column, k: Column) -> Column:
        term = sums["term"] + F.log((good - k + 1) / k * odds)
        high, low = F.greatest(term, sums["total"]), F.least(term, sums["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))
    total = F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), add, lambda sums: sums["total"])
    return F.when(rejected >= good * share, F.lit(1.0)).otherwise(F.exp(total))


def choose_cutoffs(labelled: DataFrame) -> DataFrame:
    """(stratum, cutoff) for each stratum with an eligible cutoff that gains something.

    ``labelled``: stratum, severity and good (boolean) of labelled documents that
    pass the base rules; rows with a null ``good`` are ignored.
    """
    grid = F.array(*[F.lit(float(x)) for x in CUTOFFS])
    # Place 0 counts all documents, place i those above the i-th cutoff.
    above = labelled.where("good is not null").select("stratum", "good", F.size(
        F.filter(grid, lambda cut: cut < F.col("severity"))).alias("above"))
    counts = (above.groupBy("stratum", "above").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
              .select("stratum", "good", "bad", F.explode(F.sequence(F.lit(0), "above")).alias("place"))
              .groupBy("stratum", "place").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    total = counts.where("place = 0").select(F.col("stratum").alias("of"), F.col("good").alias("all_good"),
                                             F.col("bad").alias("all_bad"))
    strata = total.agg(F.count("*").alias("strata"))
    tried = counts.where("place > 0").join(total, F.col("stratum").eqNullSafe(F.col("of")))
    level = F.lit(ERROR_RATE / len(CUTOFFS)) / strata.scalar()
    fit = tried.where(_chance_of_fewer(F.col("good"), F.col("all_good"), MAX_FALSE_REJECTION) <= level)
    gain = F.coalesce(F.try_divide(F.col("bad"), F.col("all_bad")), F.lit(0.0)) - F.try_divide(F.col("good"), F.col("all_good"))
    return (fit.where(gain > 0).groupBy("stratum").agg(F.max_by("place", F.struct(gain, "place")).alias("place"))
            .select("stratum", F.get(grid, F.col("place") - 1).alias("cutoff")))


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The cutoff table of measured documents (doc_id, stratum, counts) with ``labels``
    (doc_id, quality: 1 good, 0 bad). Small, and written so that Spark knows it."""
    good = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = measured.where(~base_failed(F.col("counts"))).select("doc_id", "stratum", severity(F.col("counts")).alias("severity"))
    return stored(choose_cutoffs(rows.join(good, "doc_id")), "quality")


def _verdict(counts: Column, cutoff: Column) -> Column:
    return ~base_failed(counts) & F.coalesce(severity(counts) <= cutoff, F.lit(True))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, lang, text): the counts, base_failed,
    kept, severity and the stratum's cutoff (null if it has none).

    A null text has no words and fails the base rules. A null language is a
    stratum of its own. Repeated rows are judged alike, each giving a row.
    """
    rows = docs.select("doc_id", F.col("lang").alias("stratum"), "text")
    measured = stored(measure(rows, "counts").drop("text"), "quality")
    cutoffs = fit_cutoffs(measured, labels).withColumnRenamed("stratum", "of")
    counts = F.col("counts")
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    base_failed(counts).alias("base_failed"), _verdict(counts, F.col("cutoff")).alias("kept"),
                    severity(counts).alias("severity"), "cutoff"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Texts are measured twice, once for the labels and once for the verdict, so
    that no text is ever shuffled.
    """
    rows = docs.select("doc_id", F.col("lang").alias("stratum"), "text")
    cutoffs = fit_cutoffs(measure(rows, "counts").drop("text"), labels)
    counts, of, cutoff = (unused(docs, x) for x in ("counts", "of", "cutoff"))
    return (measure(docs, counts).join(cutoffs.toDF(of, cutoff), F.col("lang").eqNullSafe(F.col(of)), "left")
            .where(_verdict(F.col(counts), F.col(cutoff))).select(*[docs[c] for c in docs.columns]))
