"""Deterministic holdout: size with a carried fraction, rows by smallest hash.

The holdout of a (dataset, batch) is the k rows with the smallest
(sha256 hex of 'dataset:id', id). Ranking a whole batch in one window would
put a hot batch in one task; instead rows are first bucketed by a hash prefix,
bucket sizes give each bucket's offset, and rows are ranked only inside their
bucket. Hash prefixes are uniform, so buckets stay small whatever the skew.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

HOLDOUT_RATIO = 0.2
PREFIX_CHARS = 4


def holdout_hash(dataset: Column, id_col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text 'dataset:id'."""
    return F.sha2(F.concat(dataset, F.lit(":"), id_col.cast("string")), 256)


def rank_smallest(rows: DataFrame, group_cols: list[str], k_col: str, hash_col: str,
                  tie_cols: list[str], flag: str = "in_holdout",
                  prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Adds ``flag``: whether the row is among the ``k_col`` smallest
    (``hash_col``, *``tie_cols``) of its group.

    Rows are bucketed by a prefix of the (uniform) hex hash; bucket sizes give
    each bucket's offset and rows are ranked only inside their bucket, so no
    task ever holds a whole group.
    """
    rows = rows.withColumn("_bucket", F.substring(hash_col, 1, prefix_chars))
    keys = group_cols + ["_bucket"]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    ranked = rows.join(offsets.select(*keys, "_offset"), keys)
    in_bucket = Window.partitionBy(*keys).orderBy(hash_col, *tie_cols)
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket))
    return (ranked.withColumn(flag, F.col("_rank") <= F.col(k_col))
            .drop("_bucket", "_offset", "_rank"))


def rank_by_hash(rows: DataFrame, group_cols: list[str], k_col: str,
                 prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Adds ``h`` and ``in_holdout``: whether the row is among the ``k_col``
    smallest (h, id) of its group. ``rows`` needs ``dataset`` and ``id``."""
    rows = rows.withColumn("h", holdout_hash(F.col("dataset"), F.col("id")))
    return rank_smallest(rows, group_cols, k_col, "h", ["id"], prefix_chars=prefix_chars)


def holdout_plan(counts: DataFrame, carries: DataFrame, ratio: float = HOLDOUT_RATIO) -> DataFrame:
    """Holdout size per (dataset, batch_id) with the carry passed on in batch order.

    ``counts`` has (dataset, batch_id, n); ``carries`` has (dataset, carry0).
    k = floor(ratio·n + c), next c = ratio·n + c − k in double arithmetic; a
    batch with n = 0 keeps c. A task passes once over the batches of a dataset,
    whose number grows with the batches, never with rows.
    """
    def carry_on(batches: pd.DataFrame) -> pd.DataFrame:
        batches = batches.sort_values("batch_id")
        carry, sizes, carries_after = float(batches["carry0"].iloc[0]), [], []
        for n in batches["n"].tolist():
            wanted = n * ratio + carry
            sizes.append(math.floor(wanted) if n else 0)
            carry = wanted - sizes[-1]
            carries_after.append(carry)
        return batches.assign(k=sizes, carry=carries_after)[["dataset", "batch_id", "n", "k", "carry"]]

    return (counts.join(carries, "dataset", "left").withColumn("carry0", F.coalesce("carry0", F.lit(0.0)))
            .groupBy("dataset").applyInPandas(carry_on, "dataset string, batch_id bigint, n bigint, k bigint, carry double"))
