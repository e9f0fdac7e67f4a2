"""Language of made-up texts in four invented vocabularies."""

import random

import pytest
from pyspark.sql import functions as F

from avisos.llm import language_id

DOCS = "doc_id long, text string, lang string, score int, accepted string"
SYLLABLES = {"aa": "ka to mi ru sel", "bb": "schu weg lich tz au", "cc": "qu eau ère oux ment", "dd": "ций ост на пре ли"}


def prose(lang, words, seed):
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words)).capitalize()


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["aa", "aa", "aa", "bb", "cc", "dd"]
    rows = [(k, prose(langs[k % 6], 30 + 40 * (k % 5), k), langs[k % 6], 1, "x") for k in range(600)]
    rows += [(1000, prose("cc", 60_000, 1), "cc", 1, "x"), (1001, prose("bb", 50, 2).upper(), None, 1, "x"), (None, prose("dd", 50, 3), "dd", 1, "x")]
    rows += [(2000 + k, x, "aa", 1, None) for k, x in enumerate([None, "", " \n", "123 !?", "é"])]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_held_out_documents_get_their_language(docs):
    kept = language_id.held_out(F.col("doc_id"))
    languages = language_id.sample_languages(docs.where(~kept))
    assert languages[0][0] == "aa" and {name for name, _ in languages} == set(SYLLABLES)
    found = {r.doc_id: r for r in language_id.identify(docs, languages).collect()}
    assert len(found) == docs.count()
    truth = {r.doc_id: r.lang for r in docs.where(kept & F.coalesce(F.col("doc_id") < 1000, F.lit(True))).collect()}
    assert len(truth) > 100 and all(found[k].lang_pred == lang and found[k].accepted for k, lang in truth.items())
    assert (found[1000].lang_pred, found[1001].lang_pred) == ("cc", "bb")
    assert all((found[k].lang_pred, found[k].score, found[k].accepted) == ("und", 0.0, False) for k in range(2000, 2004))
    assert found[2004].lang_pred in SYLLABLES and not found[2004].accepted
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(docs):
    none = language_id.sample_languages(docs.where("lang is null"))
    assert none == [] and {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), [("aa", b"ka to mi")]).count() == 0


def test_samples_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "PASSAGES", 16)
    many = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("mi "), F.repeat(F.lit("karu "), 200)).alias("text"), F.lit("aa").alias("lang"))
    (_, passages), = language_id.sample_languages(many)
    assert passages.count(b"\n") == 15 and len(passages) == 16 * language_id.PASSAGE_CHARS + 15
