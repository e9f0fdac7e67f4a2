"""Document quality from the text and from the site it comes from.

A logistic regression on labelled documents gives the evidence of each text. The
share of good documents of a host and of each path of it is estimated by
hierarchical empirical Bayes: a path shrinks towards its host and a host towards
all documents, the more so the fewer documents it has. How strongly is estimated
from how much hosts, and paths within hosts, differ. A document's quality joins
its own evidence with the share of its path, taken without the document itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from avisos.llm.quality_rules import measure
from avisos.session import stored

TRAINING_ROWS = 100_000  # labelled documents the text model is fitted on, chosen by hash
KEEP_FROM = 0.5
STRENGTH_BOUNDS = (1.0, 1e6)  # documents that a prior may count for


def _features(counts: Column) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "repeats": share("n_repeat_words", "n_words"), "word_length": F.log1p(share("word_chars", "n_words")),
            "dup_lines": counts["n_dup_lines"] / (counts["n_breaks"] + 1), "words": F.log1p(counts["n_words"]),
            "breaks": share("n_breaks", "n_words")}


def _log_odds(share: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(safe / (1 - safe))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def text_evidence(measured: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The model's probability of a good document as an expression of ``counts``,
    and the share of good documents it was fitted with.

    Without labels of both kinds every text has the evidence 0.5.
    """
    good = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    features = _features(F.col("counts"))
    known = stored(measured.join(good, "doc_id").select("doc_id", "label", *[c.alias(n) for n, c in features.items()]), "site-quality")
    rows, share = known.agg(F.count("*"), F.avg("label")).first()
    if not rows or share in (0.0, 1.0):
        return F.lit(0.5), 0.5
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-rows // TRAINING_ROWS))) == 0)
    fitted = LogisticRegression(regParam=1e-3, standardization=True).fit(VectorAssembler(inputCols=list(features), outputCol="features").transform(sample))
    total = F.lit(float(fitted.intercept))
    for weight, feature in zip(fitted.coefficients, features.values()):
        total = total + float(weight) * feature
    return _chance(total), float(share)


def _strength(groups: DataFrame, prior: Column) -> float:
    """For how many documents a prior should count, by the method of moments.

    ``groups``: good (sum), n and the ``prior`` share of each. Their spread beyond
    what chance alone gives is what truly differs between groups.
    """
    low, high = STRENGTH_BOUNDS
    chance = F.sum(prior * (1 - prior))
    n, extra, spread = groups.agg(F.sum("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)) - chance,
                                  F.sum(F.col("n") * prior * (1 - prior))).first()
    if not n or not spread or extra <= 0:
        return high
    return min(high, max(low, spread / extra - 1))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, host, path, text): doc_id, host, path,
    evidence (of the text alone), site_quality (of its path and host without it), quality
    and kept (quality of at least 0.5).

    ``labels``: doc_id, quality (1 good, 0 bad). Null hosts and paths are sites
    of their own, a null text has no words. Repeated rows count each time.
    """
    measured = stored(measure(docs.select("doc_id", "host", "path", "text"), "counts").drop("text"), "site-quality")
    evidence, base = text_evidence(measured, labels)
    rows = stored(measured.select("doc_id", "host", "path", evidence.alias("evidence")), "site-quality")
    paths = stored(rows.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")), "site-quality")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = F.lit(good / n if n else 0.5)
    weight = _strength(hosts, overall)
    hosts = hosts.select(F.col("host").alias("of_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n"),
                         ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("prior"))
    sites = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "of_host", F.col("path").alias("of_path"), "good", "n", "host_good", "host_n", "prior"), "site-quality")
    # A document counts neither for its path nor for its host.
    prior = (F.col("host_good") - F.col("evidence") + weight * overall) / (F.col("host_n") - 1 + weight)
    weight = _strength(sites, F.col("prior"))
    site = (F.col("good") - F.col("evidence") + weight * prior) / (F.col("n") - 1 + weight)
    quality = _chance(_log_odds(F.col("evidence")) - _log_odds(F.lit(base)) + _log_odds(F.col("site_quality")))
    return (rows.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .withColumn("site_quality", site).withColumn("quality", quality)
            .select("doc_id", "host", "path", "evidence", "site_quality", "quality", (F.col("quality") >= KEEP_FROM).alias("kept")))
