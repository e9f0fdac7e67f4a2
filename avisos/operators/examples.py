"""Labelled training examples from the stored sets, and their guards.

The label of a stored row comes from its dataset (financial → 1,
not_financial → 0), never from the stored flag. Holdout ids of either label
are removed from training by an anti-join on id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from avisos.functions.records import empty_if_null, parse_id
from avisos.functions.text import strip_ws
from avisos.operators.holdout import rank_smallest

LABEL_OF_DATASET = {"financial": 1, "not_financial": 0}
VALIDATION_SHARE = 0.2
C = 1.0  # what the losses weigh against the penalty of the weights


def labeled_examples(stored: DataFrame, split: str = "raw") -> DataFrame:
    """(id, text, app_name, label) of stored labelled rows of ``split`` with a
    valid id and non-blank text; text stripped, app_name null → ''."""
    label = (F.when(F.col("dataset") == "financial", F.lit(1))
             .when(F.col("dataset") == "not_financial", F.lit(0)))
    rows = (stored.where(F.col("dataset").isin(*LABEL_OF_DATASET) & (F.col("split") == split))
            .select(parse_id("id").alias("id"), strip_ws(F.coalesce("text", F.lit(""))).alias("text"),
                    empty_if_null("app_name").alias("app_name"), label.cast("int").alias("label")))
    return rows.where(F.col("id").isNotNull() & (F.col("text") != ""))


def holdout_ids(stored: DataFrame) -> DataFrame:
    """Distinct valid ids with a 'test' row in either labelled dataset."""
    return (stored.where(F.col("dataset").isin(*LABEL_OF_DATASET) & (F.col("split") == "test"))
            .select(parse_id("id").alias("id")).where(F.col("id").isNotNull()).distinct())


def train_exclude_test(stored: DataFrame) -> DataFrame:
    """Training examples: raw labelled rows whose id is in no holdout."""
    return labeled_examples(stored, "raw").join(holdout_ids(stored), "id", "left_anti")


def id_sets(stored: DataFrame) -> DataFrame:
    """Distinct valid (dataset, id) with an ``in_test`` flag, plus the union of
    the holdout ids of both labels under dataset 'holdout_any'."""
    valid = stored.select("dataset", "split", parse_id("id").alias("id")).where(F.col("id").isNotNull())
    per_dataset = valid.groupBy("dataset", "id").agg(F.max(F.col("split") == "test").alias("in_test"))
    holdout = holdout_ids(stored).select(F.lit("holdout_any").alias("dataset"), "id", F.lit(True).alias("in_test"))
    return per_dataset.unionByName(holdout)


def class_counts(examples: DataFrame) -> DataFrame:
    return examples.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def class_guard(examples: DataFrame) -> DataFrame:
    """One row: rows, positives, negatives and status ok / empty / one_class."""
    agg = examples.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("label") == 1).alias("positives"),
                       F.count_if(F.col("label") == 0).alias("negatives"))
    status = (F.when(F.col("rows") == 0, F.lit("empty"))
              .when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit("one_class"))
              .otherwise(F.lit("ok")))
    return agg.withColumn("status", status)


def require_both_classes(examples: DataFrame) -> dict[str, int]:
    """Stops a training job unless examples exist with both classes."""
    row = class_guard(examples).first()
    if row["status"] == "empty":
        raise RuntimeError("no labelled training examples: run the sync first and keep some rows "
                           "outside the holdout")
    if row["status"] == "one_class":
        raise RuntimeError("training needs examples of both classes")
    return {"rows": row["rows"], "positives": row["positives"], "negatives": row["negatives"]}


def dataset_counts(stored: DataFrame) -> DataFrame:
    def counts(examples: DataFrame, name: str) -> DataFrame:
        return examples.agg(F.lit(name).alias("set"), F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("label") == 1).alias("positives"),
                            F.count_if(F.col("label") == 0).alias("negatives"))
    return counts(train_exclude_test(stored), "train").unionByName(
        counts(labeled_examples(stored, "test"), "test"))


def class_weights(examples: DataFrame) -> DataFrame:
    """Balanced weight n / (2·n_c) of every example (classes summed once)."""
    sizes = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    total = F.sum("n_c").over(Window.partitionBy())
    sizes = sizes.withColumn("weight", total.cast("double") / (F.lit(2.0) * F.col("n_c")))
    return examples.join(F.broadcast(sizes.select("label", "weight")), "label")


def stratified_split(examples: DataFrame, share: float = VALIDATION_SHARE) -> DataFrame:
    """Adds ``part``: 'validation' or 'train' by a deterministic stratified split.

    Only with n >= 10 and at least 2 rows in the smaller class; otherwise all
    rows are 'train'. v = ceil(share·n) validation rows are shared between the
    classes by largest remainder (tie: label 1 first); inside a class the rows
    with the smallest sha256 hex of the decimal id (then id, then text) are
    chosen.
    """
    sizes = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    whole = Window.partitionBy()
    sizes = (sizes.withColumn("n", F.sum("n_c").over(whole))
             .withColumn("smallest", F.min("n_c").over(whole))
             .withColumn("classes", F.count(F.lit(1)).over(whole)))
    sizes = sizes.withColumn("v", F.ceil(F.col("n").cast("double") * F.lit(share)))
    sizes = (sizes.withColumn("base", F.floor(F.col("v") * F.col("n_c") / F.col("n")))
             .withColumn("rem", (F.col("v") * F.col("n_c")) % F.col("n")))
    by_remainder = Window.partitionBy().orderBy(F.desc("rem"), F.desc("label"))
    sizes = (sizes.withColumn("extra_total", F.col("v") - F.sum("base").over(whole))
             .withColumn("order", F.row_number().over(by_remainder)))
    can_split = (F.col("n") >= 10) & (F.col("smallest") >= 2) & (F.col("classes") == 2)
    quota = F.when(can_split, F.col("base") + F.when(F.col("order") <= F.col("extra_total"), 1).otherwise(0)).otherwise(0)
    sizes = F.broadcast(sizes.select("label", quota.cast("bigint").alias("_k")))
    rows = examples.join(sizes, "label").withColumn("_h", F.sha2(F.col("id").cast("string"), 256))
    ranked = rank_smallest(rows, ["label"], "_k", "_h", ["id", "text"], flag="_val")
    return ranked.withColumn("part", F.when(F.col("_val"), "validation").otherwise("train")).drop("_k", "_h", "_val")
