"""Classifiers of many small groups of examples, all fitted in one job.

A group of up to some thousand texts has far more features than rows, so its
classifier is solved by rows: the weights of the optimum are a sum of the
group's feature vectors, ``w = Σ aᵢ·xᵢ``, and Newton's method finds one number
``aᵢ`` a row and the intercept from the products of all pairs of rows, in about ten
steps without a job of their own.

Features are the same as those of :mod:`avisos.operators.model`, fitted on the
group alone. Terms are extracted, weighted and summed to coefficients by
windows, joins and aggregates over all groups together; a grouped task only
solves for ``a``. As groups have at most ``MAX_ROWS`` rows, no window and no
task holds more than that many texts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from avisos.operators import features as feat
from avisos.operators.examples import C

try:
    from pyspark import cloudpickle

    # Ship this module's code with the functions so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

MAX_ROWS = 2_000       # a task holds three tables of this size squared: 100 MB
COLUMNS_AT_ONCE = 4_096
MAX_STEPS = 200
TOLERANCE = 1e-10


@dataclass
class GroupModels:
    scored: DataFrame        # (group, id, label, probability), a row per example
    vocabulary: DataFrame    # (group, block, term, df, idf)
    categories: DataFrame    # (group, category, app_index)
    coefficients: DataFrame  # (group, block, term, weight), with a bias row per group
    termless: DataFrame      # (group) of groups whose texts share no terms: no model


def newton_logistic(products: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, float]:
    """(a, intercept) that minimise ``0.5·|w|² + Σ costsᵢ·lossᵢ`` with ``w = Σ aᵢ·xᵢ``.

    ``products`` has the scalar products of all pairs of rows, ``labels`` are 0 or 1.
    At the minimum ``aᵢ = costsᵢ·(labelᵢ − probabilityᵢ)`` and these sum to 0.
    """
    n = len(labels)
    signs = 2.0 * labels - 1.0

    def objective(a: np.ndarray, bias: float) -> float:
        dots = products @ a
        return 0.5 * a @ dots + costs @ np.logaddexp(0.0, -signs * (dots + bias))

    a, bias = np.zeros(n), 0.0
    system = np.zeros((n + 1, n + 1))
    for _ in range(MAX_STEPS):
        z = products @ a + bias
        p = np.exp(-np.logaddexp(0.0, -z))
        pull = costs * (labels - p)
        if max(np.abs(a - pull).max(), abs(pull.sum())) <= TOLERANCE * costs.max():
            return a, bias
        curve = costs * p * (1.0 - p)
        system[:n, :n] = curve[:, None] * products
        system[:n, :n].flat[::n + 1] += 1.0
        system[:n, n], system[n, :n] = curve, 1.0
        found = np.linalg.solve(system, np.append(pull + curve * z, 0.0))
        step_a, step_bias = found[:n] - a, found[n] - bias
        before, size = objective(a, bias), 1.0
        # Rounding alone may raise the objective by a few units in the last place.
        while size > 1e-6 and objective(a + size * step_a, bias + size * step_bias) > before * (1 + 1e-12):
            size /= 2
        a, bias = a + size * step_a, bias + size * step_bias
    raise RuntimeError(f"the solver did not converge in {MAX_STEPS} steps")


def row_products(terms: pd.Series, values: pd.Series) -> np.ndarray:
    """Scalar products of all pairs of sparse rows; row k has ``values[k]`` at ``terms[k]``."""
    sizes = terms.map(len).to_numpy()
    rows = np.repeat(np.arange(len(terms)), sizes)
    columns = pd.factorize(np.concatenate(terms.to_list()))[0]
    entries = np.concatenate(values.to_list())
    order = np.argsort(columns, kind="stable")
    rows, columns, entries = rows[order], columns[order], entries[order]
    products = np.zeros((len(terms), len(terms)))
    for start in range(0, int(columns[-1]) + 1, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE]))
        dense = np.zeros((len(terms), COLUMNS_AT_ONCE))
        dense[rows[part], columns[part] - start] = entries[part]
        products += dense @ dense.T
    return products


def _solve_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc", ignore_index=True)
    labels = rows["label"].to_numpy(float)
    positives = labels.sum()
    # Balanced classes: each weighs half of the rows.
    costs = C * len(labels) / 2.0 / np.where(labels == 1, positives, len(labels) - positives)
    products = row_products(rows["terms"], rows["values"])
    a, bias = newton_logistic(products, labels, costs)
    z = products @ a + bias
    return rows[["group", "doc", "id", "label", "category"]].assign(a=a, bias=bias, probability=np.exp(-np.logaddexp(0.0, -z)))


def weighted_terms(docs: DataFrame) -> DataFrame:
    """(group, doc, block, term, df, idf, value) of the texts of each group, by the
    rules of :func:`avisos.operators.features.tfidf` with a vocabulary per group."""
    def over(*keys: str):
        return Window.partitionBy("group", *keys)
    sizes = docs.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    terms = (feat.block_terms(docs, ("group", "doc"))
             .withColumn("df", F.count(F.lit(1)).over(over("block", "term"))).where(F.col("df") >= feat.MIN_DF)
             .join(sizes, "group").withColumn("idf", feat.smooth_idf(F.col("n"), F.col("df")))
             .withColumn("raw", feat.term_weight(F.col("tf"), F.col("idf"))))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(over("doc", "block")))
    return terms.select("group", "doc", "block", "term", "df", "idf", (F.col("raw") / norm).alias("value"))


def fit_groups(examples: DataFrame, keep) -> GroupModels:
    """One classifier per ``group`` of ``examples`` (group, id, text, app_name, label).

    Every group needs rows of both classes and at most ``MAX_ROWS`` rows. Repeated
    rows count again. ``keep`` writes a table that is read several times.
    """
    docs = keep(feat.documents(examples).withColumn("category", feat.app_category(F.col("app_name"))))
    terms = keep(weighted_terms(docs))
    blocks = terms.groupBy("group").agg(F.count_distinct("block").alias("blocks")).where("blocks = 2").select("group")
    termless = docs.select("group").distinct().join(blocks, "group", "left_anti")

    apps = docs.select("group", "doc", F.lit("app").alias("block"), F.col("category").alias("term"), F.lit(1.0).alias("value"))
    entries = terms.select("group", "doc", "block", "term", "value").unionByName(apps)
    vectors = entries.groupBy("group", "doc").agg(F.collect_list(F.struct(F.concat_ws(" ", "block", "term").alias("term"), "value")).alias("e"))
    solved = keep(docs.select("group", "doc", "id", "label", "category").join(blocks, "group").join(vectors, ["group", "doc"])
                  .select("group", "doc", "id", "label", "category", F.col("e.term").alias("terms"), F.col("e.value").alias("values"))
                  .groupBy("group").applyInPandas(_solve_group, "group bigint, doc bigint, id bigint, label int, category string, "
                                                                "a double, bias double, probability double"))
    weights = (entries.join(solved.select("group", "doc", "a"), ["group", "doc"])
               .groupBy("group", "block", "term").agg(F.sum(F.col("a") * F.col("value")).alias("weight")))
    bias = solved.groupBy("group").agg(F.any_value("bias").alias("weight")).select(
        "group", F.lit("bias").alias("block"), F.lit("").alias("term"), "weight")
    categories = solved.select("group", "category").distinct().withColumn(
        "app_index", F.row_number().over(Window.partitionBy("group").orderBy("category")) - 1)
    vocabulary = terms.join(blocks, "group").groupBy("group", "block", "term").agg(F.any_value("df").alias("df"), F.any_value("idf").alias("idf"))
    return GroupModels(solved.select("group", "id", "label", "probability"), vocabulary, categories, weights.unionByName(bias), termless)
