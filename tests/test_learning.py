"""Features, training, saved models and prediction on small made-up notifications."""

import datetime as dt
import os
import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from avisos.functions import terms
from avisos.operators import features as feat
from avisos.operators import solver
from avisos.operators.group_models import _solve_group, newton_logistic
from avisos.operators.keywords import keyword_join
from avisos.plans.prediction import  text_key
from avisos.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 1, 5)
PAID = ["compra aprovada no mercado", "compra aprovada na padaria", "pix recebido no mercado", "pix recebido na padaria", "compra aprovada na loja", "pix recebido na loja"]
OTHER = ["oferta imperdivel hoje", "novo filme hoje", "oferta de filme", "novo episodio hoje", "oferta imperdivel", "novo episodio"]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(k, text, "banco" if label else "", label) for label, texts in ((1, PAID), (0, OTHER)) for k, text in enumerate(texts, 10 * label)]
    return spark.createDataFrame(rows, "id long, text string, app_name string, label int")


def test_tfidf(spark):
    docs = spark.createDataFrame([(1, "ab ab cd"), (2, "ab cd"), (3, "ab x"), (4, "")], "doc long, norm string")
    terms = feat.word_ngrams(docs).selectExpr("'word' block", "*")
    vocab = feat.doc_freq(terms, 3)
    # "ab ab" is in one text only, and "x" is no word.
    assert {r.term: (r.df, round(r.idf, 6)) for r in vocab.collect()} == {"ab": (3, 1.0), "cd": (2, 1.287682), "ab cd": (2, 1.287682)}
    weights = {(r.doc, r.term): round(r.weight, 4) for r in feat.tfidf(terms, vocab).collect()}
    assert weights == {(1, "ab"): 0.6809, (1, "cd"): 0.5179, (1, "ab cd"): 0.5179,
                       (2, "ab"): 0.4813, (2, "cd"): 0.6198, (2, "ab cd"): 0.6198, (3, "ab"): 1.0}


def test_texts_weighted_in_their_rows_equal_tfidf(spark):
    texts = [(k, text, app) for k, (text, app) in enumerate([("ab ab cd", "x"), ("ab cd", None), ("ab x", "y"), ("", "x"), ("ééé ab, cd", "x")])]
    docs = spark.createDataFrame(texts, "doc long, norm string, app_name string")
    terms = feat.block_terms(docs)
    vocab = feat.doc_freq(terms, 5)
    rows = feat.weigh_texts(docs, vocab, ("doc",), ("block", "term")).selectExpr("doc", "inline(arrays_zip(block, term, weight))")
    expected = {(r.doc, r.block, r.term): r.weight for r in feat.tfidf(terms, vocab).collect()}
    assert {(r.doc, r.block, r.term): r.weight for r in rows.collect()} == pytest.approx(expected) and expected


def shuffled_by(df, key: str) -> bool:
    """Whether rows move between tasks by ``key`` to compute ``df``."""
    return re.search(rf"hashpartitioning\([^)]*\b{key}#", df._jdf.queryExecution().executedPlan().toString()) is not None


def test_terms_are_counted_in_the_tasks(spark, monkeypatch):
    """A task counts repeated texts each time, and adds up what it knows before it knows too many terms."""
    norms = ["ab ab cd", "ab cd", "ab cd", "", "x", None]
    docs = spark.createDataFrame(enumerate(norms), "doc long, norm string")
    expected = {(r.block, r.term): (r.df, r.idf) for r in feat.doc_freq(feat.block_terms(docs), 6).collect()}
    assert {(r.block, r.term): (r.df, r.idf) for r in feat.text_freq(docs, 6).collect()} == expected and expected["word", "ab"][0] == 3
    monkeypatch.setattr(terms, "TERMS_AT_ONCE", 2)
    batches = [pa.record_batch({"norm": pa.array(norms[k:k + 2], pa.string())}) for k in (0, 2, 4)]
    parts = [row for batch in terms.document_frequencies(iter(batches)) for row in batch.to_pylist()]
    assert sum(r["df"] for r in parts if r["term"] == "ab") == 3 and len([r for r in parts if r["term"] == "ab"]) == 2


def test_only_terms_of_the_wanted_blocks_are_looked_up():
    part = pa.table({"part": pa.array([4, 4], pa.int32()), "norm": ["ab cd", None], "category": ["x", "y"]})
    assert {tuple(r.values()) for r in terms.distinct_terms(("word",))(part).to_pylist()} == {(4, "word", "ab"), (4, "word", "cd"), (4, "word", "ab cd")}


def test_char_ngrams_stay_inside_padded_words(spark):
    docs = spark.createDataFrame([(1, "ab ab c")], "doc long, norm string")
    assert {(r.term, r.tf) for r in feat.char_ngrams(docs).collect()} == {(" ab", 2), ("ab ", 2), (" ab ", 2), (" c ", 1)}


def test_rows_are_numbered_in_order(spark):
    numbered = feat.number_rows(spark.range(1000).selectExpr("(id * 7) % 1000 AS x"), ["x"], "n")
    assert numbered.where("n != x + 1").count() == 0 and numbered.count() == 1000
    # A window over the rows would hold all rows of a partition in memory.
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("function", [solver.curvature, solver.drawn, _solve_group])
def test_functions_of_tasks_need_no_installed_library(function, tmp_path):
    """Executors get the code of the solvers with the job."""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    load = "import pickle, sys; assert callable(pickle.load(sys.stdin.buffer))"
    done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(function), cwd=tmp_path, env=env, capture_output=True)
    assert done.returncode == 0, done.stderr.decode()


def test_newton_reaches_the_minimum():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 90)) * (rng.random((40, 90)) < 0.2)
    labels = (rng.random(40) < 0.3).astype(float)
    costs = rng.uniform(0.5, 3.0, 40)
    a, bias = newton_logistic(x @ x.T, labels, costs)
    weights = x.T @ a
    missed = costs * (1 / (1 + np.exp(-(x @ weights + bias))) - labels)
    # The gradient of the objective in the weights and in the intercept.
    assert np.abs(weights + x.T @ missed).max() < 1e-8 and abs(missed.sum()) < 1e-8


def test_large_fits_reach_the_minimum_in_few_jobs(spark, monkeypatch):
    """More rows than the sample that the solver starts from, in several partitions."""
    monkeypatch.setattr(solver, "CLASS_SAMPLE", 80)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 60)) * (rng.random((400, 60)) < 0.2)
    labels, costs = (rng.random(400) < 0.3).astype(int), rng.uniform(0.5, 3.0, 400)
    rows = [(k, int(labels[k]), float(costs[k]), np.flatnonzero(v).tolist(), v[v != 0].tolist()) for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "doc long, label int, cost double, indices array<int>, values array<double>").repartition(3)
    spark.sparkContext.setJobGroup("large fit", "")
    weights, intercept = solver.minimise(table, 60)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("large fit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    missed = costs * (1 / (1 + np.exp(-(x @ weights + intercept))) - labels)
    assert np.abs(weights + x.T @ missed).max() < 1e-6 and abs(missed.sum()) < 1e-6
    assert 0 < len(jobs) < 150


@pytest.mark.parametrize("part_chars", [4, 1_000_000])
def test_keywords(spark, part_chars):
    long = "muito " * 900 + "longo"
    weights = spark.createDataFrame([("d", "Cartão", 5), ("d", "cartao", 2), ("d", "ao", 1), ("d", "a", 10), ("d", "ao cre", 100), ("d", " ", 9), ("d", "pix", None), ("e", "zz", 3),
                                     ("e", "ao", 7), ("f", long, 4)], SCHEMAS["keyword_weights"])
    if part_chars == 4:
        weights = weights.where("dictionary <> 'f'")  # else a pass for every four characters of it
    texts = spark.createDataFrame([(1, 5, "CARTÃO crédito cartão"), (2, 5, "pix"), (3, 6, None), (4, 7, "zz" + " b" * 20_000 + " ao"), (5, 8, f"x{long}x")],
                                  "row long, id long, text string")
    expected = [(1, 5, "d", 116, 4), (1, 5, "e", 7, 1), (4, 7, "d", 11, 2), (4, 7, "e", 10, 2)] + [(5, 8, "f", 4, 1)] * (part_chars > 4)
    assert sorted(map(tuple, keyword_join(texts, weights, part_chars).collect())) == expected
    assert keyword_join(texts, weights.limit(0), part_chars).count() == 0


def test_json_of_predictions_shuffles_short_keys(spark):
    keys = spark.createDataFrame([("a", "b"), ("ab", "")], "text string, app_name string").select(text_key("text", "app_name").alias("k")).collect()
    assert len({bytes(r.k) for r in keys}) == 2 and {len(r.k) for r in keys} == {16}
