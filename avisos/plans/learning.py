"""Learning jobs over the stored sets: examples, features, training, scoring.

Training examples are the raw labelled stored rows outside every holdout
(``train_exclude_test``); the holdout is the 'test' split. Feature tables are
fitted on the training examples and applied to any other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.operators import examples as ex
from avisos.operators import features as feat
from avisos.operators import model as mdl
from avisos.plans import sql_rules as R
from avisos.session import stored as keep_table
from avisos.sources.tables import read_table

DEFAULT_VERSION = "2.0.0"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_notifications")


def _keep(df: DataFrame) -> DataFrame:
    return keep_table(df, "learning")


def labeled_examples(spark: SparkSession, root: str) -> DataFrame:
    return ex.labeled_examples(_stored(spark, root), "raw")


def train_exclude_test(spark: SparkSession, root: str) -> DataFrame:
    return ex.train_exclude_test(_stored(spark, root))


def id_set(spark: SparkSession, root: str) -> DataFrame:
    return ex.id_sets(_stored(spark, root))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return ex.class_counts(ex.train_exclude_test(_stored(spark, root)))


def class_guard(spark: SparkSession, root: str) -> DataFrame:
    return ex.class_guard(ex.train_exclude_test(_stored(spark, root)))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    return ex.dataset_counts(_stored(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return ex.class_weights(ex.train_exclude_test(_stored(spark, root))).select("id", "label", "weight")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return ex.stratified_split(ex.train_exclude_test(_stored(spark, root))).select("id", "label", "part")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return feat.documents(ex.train_exclude_test(_stored(spark, root)))


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return feat.word_ngrams(_documents(spark, root), ("doc", "id"))


def char_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return feat.char_ngrams(_documents(spark, root), ("doc", "id"))


def _fitted(spark: SparkSession, root: str):
    return mdl.fit_features(ex.train_exclude_test(_stored(spark, root)), _keep)


def doc_freq(spark: SparkSession, root: str) -> DataFrame:
    fitted = mdl.fit_vocabulary(ex.train_exclude_test(_stored(spark, root)), _keep)
    return fitted.vocab.select("block", "term", "df", "idf")


def _tfidf_block(spark: SparkSession, root: str, block: str) -> DataFrame:
    fitted, docs, _ = _fitted(spark, root)
    weights = feat.weigh_texts(docs, fitted.vocab.where(F.col("block") == block), ("doc",), ("term",), (block,))
    return weights.select("doc", F.inline(F.arrays_zip("term", "weight")))


def tfidf_word(spark: SparkSession, root: str) -> DataFrame:
    return _tfidf_block(spark, root, "word")


def tfidf_char(spark: SparkSession, root: str) -> DataFrame:
    return _tfidf_block(spark, root, "char")


def app_onehot(spark: SparkSession, root: str) -> DataFrame:
    """Training app index of the category of every landed row (null if unseen)."""
    categories = feat.app_categories(ex.train_exclude_test(_stored(spark, root)))
    feed = read_table(spark, root, "feed_records")
    return (feed.select("id", feat.app_category(F.col("app_name")).alias("category"))
            .join(categories, "category", "left").select("id", "category", "app_index"))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    fitted, docs, _ = _fitted(spark, root)
    rows, _ = mdl.vectors(docs, fitted)
    return rows


def score_linear(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Probability of class 1 of every holdout example under ``version``'s weights."""
    stored = _stored(spark, root)
    fitted = mdl.fit_vocabulary(ex.train_exclude_test(stored), _keep)
    coefficients = read_table(spark, root, "model_coefficients").where(F.col("version") == version)
    return mdl.score_examples(ex.labeled_examples(stored, "test"), fitted, coefficients, _keep)


def train_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the classifier on the training examples; probability per example
    from the model fitted on all of them (see :mod:`avisos.plans.training`)."""
    from avisos.plans.training import train_and_record
    return train_and_record(spark, root).scored


# --- reference queries in SQL ------------------------------------------------

def _examples_sql(split: str) -> str:
    text = R.strip("coalesce(text, '')")
    return f"""
SELECT {R.valid_id('id')} AS id, {text} AS text, coalesce(app_name, '') AS app_name,
       CAST(CASE WHEN dataset = 'financial' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM stored_notifications
WHERE dataset IN ('financial', 'not_financial') AND split = '{split}'
  AND {R.valid_id('id')} IS NOT NULL AND {text} <> ''
"""


_TRAINING = f"""
examples AS ({_examples_sql('raw')}),
holdout AS (SELECT DISTINCT {R.valid_id('id')} AS id FROM stored_notifications
            WHERE dataset IN ('financial', 'not_financial') AND split = 'test'),
training AS (SELECT e.* FROM examples e WHERE NOT EXISTS (SELECT 1 FROM holdout h WHERE h.id = e.id))
"""

LABELED_EXAMPLES_SQL = _examples_sql("raw")

TRAINING_EXAMPLES_SQL = f"WITH {_TRAINING} SELECT * FROM training"

STORED_ID_SETS_SQL = f"""
WITH v AS (SELECT dataset, split, {R.valid_id('id')} AS id FROM stored_notifications)
SELECT dataset, id, bool_or(split = 'test') AS in_test FROM v WHERE id IS NOT NULL GROUP BY dataset, id
UNION ALL
SELECT DISTINCT 'holdout_any' AS dataset, id, true AS in_test FROM v
WHERE id IS NOT NULL AND split = 'test' AND dataset IN ('financial', 'not_financial')
"""

CLASS_COUNTS_SQL = f"WITH {_TRAINING} SELECT label, count(*) AS n FROM training GROUP BY label"

CLASS_GUARD_SQL = f"""
WITH {_TRAINING},
c AS (SELECT count(*) AS rows, count_if(label = 1) AS positives, count_if(label = 0) AS negatives FROM training)
SELECT rows, positives, negatives,
       CASE WHEN rows = 0 THEN 'empty' WHEN positives = 0 OR negatives = 0 THEN 'one_class' ELSE 'ok' END AS status
FROM c
"""

DATASET_COUNTS_SQL = f"""
WITH {_TRAINING}, tests AS ({_examples_sql('test')})
SELECT 'train' AS set, count(*) AS rows, count_if(label = 1) AS positives, count_if(label = 0) AS negatives
FROM training
UNION ALL
SELECT 'test', count(*), count_if(label = 1), count_if(label = 0) FROM tests
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_TRAINING},
sizes AS (SELECT label, count(*) AS n_c, sum(count(*)) OVER () AS n FROM training GROUP BY label)
SELECT t.id, t.label, CAST(s.n AS DOUBLE) / (2.0 * s.n_c) AS weight FROM training t JOIN sizes s USING (label)
"""
