"""The solver of large classifiers: Newton's method, a Spark job per product with the Hessian.

It minimises ``0.5·|w|² + Σ costᵢ·lossᵢ`` over the weights ``w`` and a free intercept. A
sample of at most 2,000 rows is solved on the driver first, which gives a start near the
minimum. Each step then draws about 2,000 rows, those that bend the objective most with the
best chance, for a preconditioner that keeps its conjugate gradients few. The samples only
save time: all rows decide where the minimum is. The objective curves by at least 1 in every
weight, so at a gradient of ``TOLERANCE`` the weights are no further than that from the minimum.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from avisos.operators.group_models import newton_logistic, row_products

try:
    from pyspark import cloudpickle

    # Ship this module's code with the functions so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

CLASS_SAMPLE = 1_000
STEP_SAMPLE = 2_000
TOLERANCE = 1e-7
MAX_STEPS = 100
MAX_PRODUCTS = 500  # in one step

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # first entry of each row, index, value, label, cost


def sparse_block(rows: pd.DataFrame) -> Block:
    """``rows`` as arrays; each has at least one entry."""
    sizes = rows["indices"].map(len).to_numpy()
    return (np.cumsum(sizes) - sizes, np.concatenate(rows["indices"].to_list()).astype(np.int32),
            np.concatenate(rows["values"].to_list()), rows["label"].to_numpy(float), rows["cost"].to_numpy(float))


def dots(block: Block, w: np.ndarray) -> np.ndarray:
    """Scalar product of each row with ``w``, whose last number belongs to the intercept."""
    first, index, value, *_ = block
    return np.add.reduceat(value * w[index], first) + w[-1]


def summed(block: Block, a: np.ndarray, size: int) -> np.ndarray:
    """Σ aᵢ·xᵢ over the rows of ``block``, the intercept last."""
    first, index, value, *_ = block
    return np.append(np.bincount(index, value * np.repeat(a, np.diff(first, append=len(index))), size - 1), a.sum())


def probability(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -z))


def loss_and_gradient(block: Block, w: np.ndarray) -> np.ndarray:
    """The gradient of the losses, their sum, and the sum of their second derivatives."""
    *_, label, cost = block
    z = dots(block, w)
    p = probability(z)
    loss = cost @ np.logaddexp(0.0, (1.0 - 2.0 * label) * z)
    return np.append(summed(block, cost * (p - label), len(w)), (loss, cost @ (p * (1.0 - p))))


def drawn(block: Block, w: np.ndarray, bend: float, chance: np.random.Generator) -> pd.DataFrame:
    """About ``STEP_SAMPLE`` rows of all blocks together, picked by their second derivatives,
    which sum to ``bend``; ``cost`` is that of a row and of those it stands for."""
    first, index, value, label, cost = block
    p = probability(dots(block, w))
    share = np.minimum(STEP_SAMPLE * cost * p * (1.0 - p) / bend, 1.0)
    taken = np.flatnonzero(chance.random(len(label)) < share)
    ends = np.append(first, len(index))
    return pd.DataFrame({"indices": [index[ends[k]:ends[k + 1]] for k in taken], "values": [value[ends[k]:ends[k + 1]] for k in taken],
                         "label": label[taken], "cost": cost[taken] / share[taken]})


def curvature(block: Block, w: np.ndarray, v: np.ndarray) -> np.ndarray:
    p = probability(dots(block, w))
    return summed(block, block[-1] * p * (1.0 - p) * dots(block, v), len(w))


def conjugate_gradients(product: Callable, precondition: Callable, target: np.ndarray, accuracy: float) -> np.ndarray:
    """x with ``|product(x) − target| ≤ accuracy``."""
    x, left = np.zeros_like(target), target.copy()
    y = precondition(left)
    direction, size = y, left @ y
    for _ in range(MAX_PRODUCTS):
        if np.linalg.norm(left) <= accuracy:
            break
        moved = product(direction)
        step = size / (direction @ moved)
        x, left = x + step * direction, left - step * moved
        y = precondition(left)
        size, before = left @ y, size
        direction = y + size / before * direction
    return x


def minimise(rows: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """(weights, intercept) at the minimum over ``rows`` (doc, label, cost, indices, values)
    with ``size`` features; both labels must occur."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    parts = [rows.where(F.col("label") == label).orderBy(F.xxhash64("doc"), "doc").limit(CLASS_SAMPLE).toPandas() for label in sorted(counts)]
    for part, label in zip(parts, sorted(counts)):
        part["cost"] *= counts[label] / len(part)
    few = pd.concat(parts, ignore_index=True)
    sample = sparse_block(few)
    a, bias = newton_logistic(row_products(few["indices"], few["values"]), sample[3], sample[4])
    w = summed(sample, a, size + 1)
    w[-1] = bias
    penalty = np.append(np.ones(size), 0.0)

    spark = rows.sparkSession.sparkContext
    packed = rows.select("label", "cost", "indices", "values").mapInPandas(
        lambda tables: (pd.DataFrame({"block": [pickle.dumps(sparse_block(t))]}) for t in tables if len(t)), "block binary").rdd.map(
        lambda r: pickle.loads(r["block"])).persist(StorageLevel.MEMORY_AND_DISK)

    def over_all(function: Callable, *vectors: np.ndarray) -> np.ndarray:
        sent = spark.broadcast(vectors)

        def of_part(part: Iterator[Block]) -> Iterator[np.ndarray]:
            total = None
            for block in part:
                found = function(block, *sent.value)
                total = found if total is None else total + found
            return iter(() if total is None else (total,))
        try:
            return packed.mapPartitions(of_part).treeReduce(np.add)
        finally:
            sent.destroy()

    def objective(w: np.ndarray) -> tuple[float, np.ndarray, float]:
        found = over_all(loss_and_gradient, w)
        return found[-2] + 0.5 * (penalty * w) @ w, found[:-2] + penalty * w, found[-1]

    def preconditioner(w: np.ndarray, bend: float, step: int) -> Callable:
        """Solves for the Hessian at ``w`` of a sample of the rows."""
        sent = spark.broadcast(w)

        def of_part(part: int, blocks: Iterator[Block]) -> Iterator[pd.DataFrame]:
            chance = np.random.default_rng([step, part])
            return (drawn(block, sent.value, bend, chance) for block in blocks)
        try:
            few = pd.concat(packed.mapPartitionsWithIndex(of_part).collect(), ignore_index=True)
        finally:
            sent.destroy()
        if few.empty:
            return lambda v: v
        sample = sparse_block(few)
        p = probability(dots(sample, w))
        root = np.sqrt(sample[4] * p * (1.0 - p))
        inner = np.linalg.inv(np.eye(len(root)) + root[:, None] * (row_products(few["indices"], few["values"]) + 1.0) * root)
        return lambda v: v - summed(sample, root * (inner @ (root * dots(sample, v))), size + 1)

    try:
        loss, gradient, bend = objective(w)
        for number in range(MAX_STEPS):
            steepness = np.linalg.norm(gradient)
            if steepness <= TOLERANCE:
                return w[:-1], float(w[-1])
            step = conjugate_gradients(lambda v: over_all(curvature, w, v) + penalty * v, preconditioner(w, bend, number), -gradient,
                                       max(steepness * min(0.1, steepness), TOLERANCE / 2))
            length = 1.0
            while True:
                new_loss, new_gradient, new_bend = objective(w + length * step)
                # Near the minimum the loss changes by less than its rounding; there the gradient tells.
                if new_loss <= loss or np.linalg.norm(new_gradient) < steepness:
                    break
                length /= 2
                if length < 1e-9:
                    raise RuntimeError("the solver found no way down")
            w, loss, gradient, bend = w + length * step, new_loss, new_gradient, new_bend
        raise RuntimeError(f"the solver did not converge in {MAX_STEPS} steps")
    finally:
        packed.unpersist()


def probabilities(rows: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """(doc, id, label, probability) of each of ``rows``, which also have a cost."""
    sent = rows.sparkSession.sparkContext.broadcast(np.append(weights, intercept))

    def score(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (t[["doc", "id", "label"]].assign(probability=probability(dots(sparse_block(t), sent.value))) for t in tables if len(t))

    return rows.mapInPandas(score, "doc long, id long, label int, probability double")
