"""Quality rules and site quality on made-up labelled documents."""

from math import comb

import pytest
from pyspark.sql import functions as F

from avisos.llm import quality_rules, site_quality

DOCS = "doc_id long, text string, lang string, cutoff string"


@pytest.fixture(scope="module")
def corpus(spark):
    """300 plain and 60 shouted documents of one language, a few of another."""
    plain = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    rows = [(k, f"{plain} {k}", "en", "x") for k in range(300)]
    rows += [(300 + k, f"{plain} {k}".upper().replace(" ", "## "), "en", "x") for k in range(60)]
    rows += [(400, f"{plain}".upper(), "xx", "x"), (401, None, "en", "x"), (402, "too short", None, "x"), (403, "la " * 80, "en", "x")]
    labels = [(k, int(k < 300)) for k in range(0, 360)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")


def test_counts_of_words_lines_and_windows(spark):
    texts = ["a b c a b c", "a b\na b\n\n \na b", " x# \x0b y|\n", None, "a a a a", "one two three four two three four", "é\u00a0é É"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = [tuple(r.c)[:5] for r in quality_rules.measure(docs, "c").orderBy("doc_id").collect()]
    assert found == [(6, 6, 0, 0, 6), (6, 6, 0, 2, 6), (2, 4, 2, 0, 0), (0, 0, 0, 0, 0), (4, 4, 0, 0, 4),
                     (7, 27, 0, 0, 6), (2, 4, 0, 0, 0)]


def test_exact_binomial_chance(spark):
    expected = sum(comb(400, k) * 0.05 ** k * 0.95 ** (400 - k) for k in range(9))
    row = spark.range(1).select(quality_rules._chance_of_fewer(F.lit(8).cast("long"), F.lit(400).cast("long"), 0.05).alias("p")).first()
    assert row.p == pytest.approx(expected, rel=1e-9)


def test_verdicts(corpus):
    docs, labels = corpus
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs, labels).collect()}
    assert all(found[k] == (False, True) for k in range(300))
    assert all(found[k] == (False, False) for k in range(300, 360))
    assert found[400] == (False, True)  # no labels in its language: nothing can be shown
    assert found[401] == found[402] == found[403] == (True, False)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, v in found.items() if v[1]}


def test_few_labels_show_no_cutoff(corpus):
    docs, labels = corpus
    few = labels.where("doc_id % 10 = 0")
    assert {r.doc_id for r in quality_rules.judge(docs, few).where("not base_failed and not kept").collect()} == set()
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_a_cutoff_that_gains_nothing_is_not_used(spark):
    rows = [(of, 0.0, True) for of in ("all good", "bad not severe", "bad severe")] * 400
    rows += [(of, 0.15, True) for of in ("all good", "bad not severe", "bad severe")]
    rows += [("bad not severe", 0.0, False), ("bad severe", 0.15, False), ("all bad", 0.15, False)]
    labelled = spark.createDataFrame(rows, "stratum string, severity double, good boolean")
    assert [tuple(r) for r in quality_rules.choose_cutoffs(labelled).collect()] == [("bad severe", 0.1)]


def test_site_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    sites = docs.withColumns({"host": F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("host"), F.col("doc_id") % 3)), "path": F.col("lang")})
    trained = labels.where("doc_id % 2 = 0")
    found = {r.doc_id: r.kept for r in site_quality.score(sites, trained).collect()}
    held = [r for r in labels.where("doc_id % 2 = 1").collect()]
    assert len(found) == docs.count()
    assert sum(found[r.doc_id] == bool(r.quality) for r in held) >= 0.95 * len(held)


def test_a_document_does_not_count_for_its_own_site(corpus):
    docs, labels = corpus
    alone = F.col("doc_id").isin(0, 1, 300, 301)  # two good and two bad ones, each on a host of its own
    host = F.when(alone, F.concat(F.lit("only"), F.col("doc_id"))).otherwise("all")
    rows = site_quality.score(docs.withColumns({"host": host, "path": F.lit(None).cast("string")}), labels).where("host <> 'all'").collect()
    assert len(rows) == 4 and len({r.evidence > 0.5 for r in rows}) == 2
    assert max(r.site_quality for r in rows) - min(r.site_quality for r in rows) < 1e-9
    assert site_quality.score(docs.limit(0).withColumns({"host": host, "path": F.lit("x")}), labels).count() == 0


def test_sparse_paths_shrink_to_their_host(spark):
    groups = spark.createDataFrame([(90.0, 100), (10.0, 100), (50.0, 100)], "good double, n long")
    strong = site_quality._strength(groups, F.lit(0.5))
    alike = site_quality._strength(spark.createDataFrame([(50.0, 100), (51.0, 100)], "good double, n long"), F.lit(0.5))
    assert strong < 5 < alike
