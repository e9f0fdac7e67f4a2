"""The financial-notification classifier: fitted features, training, scoring.

A fitted model is a vocabulary table (block, term, df, idf), the training app
categories, and linear weights (block, term, weight) with one bias row. Scoring
is relational: features ⋈ weights → Σ weight·value → sigmoid, so any table of
texts is scored with joins and aggregates, whatever model produced the weights.

Training assembles one sparse vector per document and minimises
``0.5·|w|² + C·Σ sᵢ·lossᵢ`` with balanced class weights ``sᵢ`` and an unpenalised
intercept, see :mod:`avisos.operators.solver`. The result is kept as an MLlib model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F

from avisos.functions.scores import sigmoid
from avisos.functions.text import normalize_text
from avisos.operators import features as feat
from avisos.operators.examples import C, class_weights
from avisos.operators.solver import minimise, probabilities
from avisos.session import stored

ROWS_PER_PARTITION = 20_000


@dataclass
class FittedFeatures:
    vocab: DataFrame        # (block, term, df, idf) of kept terms
    categories: DataFrame   # (category, app_index)
    n_docs: int

    @cached_property
    def index(self) -> tuple[DataFrame, int]:
        """(block, term, index) of every feature, and how many there are."""
        index, size = feat.feature_index(self.vocab, self.categories)
        return stored(index, "feature_index"), size

    @property
    def terms(self) -> DataFrame:
        """(block, term, idf) of every feature; app categories weigh 1."""
        apps = self.categories.select(F.lit("app").alias("block"), F.col("category").alias("term"), F.lit(1.0).alias("idf"))
        return self.vocab.select("block", "term", "idf").unionByName(apps)


def fit_features(examples: DataFrame, materialize=None) -> tuple[FittedFeatures, DataFrame, DataFrame]:
    """Vocabulary and categories of ``examples``; also returns the documents
    and their (doc, block, term, tf) terms."""
    keep = materialize or (lambda df: df)
    docs = keep(feat.documents(examples).drop("text"))
    return _fitted(docs, keep), docs, feat.block_terms(docs)


def fit_vocabulary(examples: DataFrame, keep) -> FittedFeatures:
    """The features of :func:`fit_features`, for use on other texts: the documents get no numbers."""
    return _fitted(keep(examples.select(normalize_text("text").alias("norm"), "app_name")), keep)


def _fitted(docs: DataFrame, keep) -> FittedFeatures:
    n_docs = docs.count()
    vocab = keep(feat.text_freq(docs, n_docs))
    feat.require_terms(vocab)
    return FittedFeatures(vocab, keep(feat.app_categories(docs)), n_docs)


def linear_terms(fitted: FittedFeatures, coefficients: DataFrame) -> tuple[DataFrame, float]:
    """(block, term, idf, beta) of every feature, and the bias, under ``coefficients``
    (block, term, weight) of one model version; terms without a coefficient have beta 0."""
    bias = coefficients.where("block = 'bias'").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    beta = coefficients.where("block <> 'bias'").groupBy("block", "term").agg(F.sum("weight").alias("beta"))
    return fitted.terms.join(beta, ["block", "term"], "left").fillna(0.0, ["beta"]), float(bias)


def linear_probability(texts: DataFrame, fitted: FittedFeatures, coefficients: DataFrame,
                       keys: tuple[str, ...]) -> DataFrame:
    """(keys, z, probability) of each of ``texts`` under ``coefficients`` (block, term,
    weight) of one model version; terms without a coefficient add 0."""
    terms, bias = linear_terms(fitted, coefficients)
    scored = feat.score_texts(texts, terms, keys).withColumn("z", F.lit(bias) + F.col("z"))
    return scored.withColumn("probability", sigmoid(F.col("z")))


def score_examples(examples: DataFrame, fitted: FittedFeatures, coefficients: DataFrame, keep) -> DataFrame:
    """id, label and probability of each row of ``examples``, repeats kept."""
    texts = keep(examples.select(F.monotonically_increasing_id().alias("_row"), "id", "label", "app_name", normalize_text("text").alias("norm")))
    return linear_probability(texts, fitted, coefficients, ("_row", "id", "label")).select("id", "label", "probability")


def vectors(texts: DataFrame, fitted: FittedFeatures) -> tuple[DataFrame, int]:
    """(doc, size, indices, values) of each of ``texts`` (doc, norm, app_name) in the
    feature space of ``fitted``, indices ascending; and the size."""
    index, size = fitted.index
    terms = fitted.terms.join(index, ["block", "term"])
    rows = feat.weigh_texts(texts, terms, ("doc",), ("index",)).where(F.size("index") > 0)
    return rows.select("doc", F.lit(size).alias("size"), F.col("index").alias("indices"), F.col("weight").alias("values")), size


def fit_logistic(examples: DataFrame, materialize=None, c: float = C):
    """Fit the classifier on ``examples`` (id, text, app_name, label).

    Returns (model, fitted features, scored) where ``scored`` has one row per
    example: doc, id, label, probability of class 1 under the fitted model.
    """
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.wrapper import JavaWrapper

    fitted, docs, _ = fit_features(examples, materialize)
    rows, size = vectors(docs, fitted)
    weighted = class_weights(docs.select("doc", "id", "label"))
    data = rows.join(weighted, "doc").select("doc", "id", F.col("label").cast("int").alias("label"),
                                             (F.col("weight") * c).alias("cost"), "indices", "values")
    # Every step of the solver is a few jobs over these partitions: sized by rows, so
    # that small fits are not dominated by task overhead.
    data = stored(data.repartition(-(-fitted.n_docs // ROWS_PER_PARTITION)), "solver_input")
    weights, intercept = minimise(data, size)
    model = LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", "notifications", Vectors.dense(weights), intercept))
    return model, fitted, probabilities(data, weights, intercept)


def model_coefficients(model, fitted: FittedFeatures) -> DataFrame:
    """The fitted weights as a (block, term, weight) table with the bias row."""
    spark = fitted.vocab.sparkSession
    index, size = fitted.index
    weights = spark.createDataFrame(pa.table({"index": np.arange(size, dtype=np.int32), "weight": model.coefficients.toArray()}))
    bias = spark.createDataFrame([("bias", "", float(model.intercept))], "block string, term string, weight double")
    return index.join(weights, "index").select("block", "term", "weight").unionByName(bias)
