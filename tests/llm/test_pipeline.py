"""The corpus pipeline on made-up documents, stage by stage and as a whole."""

import random

import pytest

import corpus_pipeline
from avisos.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    rng = random.Random(seed)
    return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(words // 20))


@pytest.fixture(scope="module")
def root(spark):
    item = prose(900, 40).replace("\n", " ")
    texts = {k: prose(k) for k in range(30)}
    texts |= {30: texts[3], 31: "too short", 32: None, 33: "", 34: f"{prose(34)}\n{item}", 35: f"{prose(35)}\n{prose(4).splitlines()[0]}"}
    rows = [(k, t, "en", ("a", "b", None)[k % 3], len(t or "")) for k, t in texts.items()]
    path = new_run_dir(spark, "test")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_on_what_the_one_before_kept(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, single, clean = kept
    assert set(good) == set(lines) == {*range(31), 34, 35}
    assert lines[30] == "" and lines[35] == prose(35) and lines[3] == prose(3)  # lines that an earlier document has are gone
    assert set(single) == set(good) and set(clean) == set(good) - {34}


def test_whole_pipeline(spark, root):
    found = corpus_pipeline.run(spark, root).collect()
    assert found and {r.doc_id for r in found} <= {*range(31), 35}
    assert all(r.text == prose(r.doc_id) and r.n_chars == len(r.text) for r in found)


def test_pipeline_of_no_documents(spark, root):
    path = new_run_dir(spark, "test")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
