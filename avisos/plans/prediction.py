"""Prediction jobs: classify notifications and attach transaction fields.

A trained model is loaded by its run-log entry, with the features it was fitted
on; of older versions only the weights are kept. Landed rows are scored per
distinct (text, app_name), so a template repeated across millions of
notifications is featurised once, and the scores are joined back.
Blank texts get 'unknown' with confidence 0.0 and are never scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from avisos.functions.extraction import TRANSACTION_TYPE, transaction_struct
from avisos.functions.records import parse_id
from avisos.functions.scores import DEFAULT_LOWER, DEFAULT_UPPER, FINANCIAL, UNKNOWN, check_bounds, confidence, resolve_label
from avisos.functions.text import normalize_text, padded, strip_ws
from avisos.operators import examples as ex
from avisos.operators import model as mdl
from avisos.operators.registry import registry_resolve
from avisos.session import new_run_dir, stored as keep_table
from avisos.sources.tables import read_table

DEFAULT_VERSION = "2.0.0"
PREDICTION_COLUMNS = ["id", "label", "confidence", "transaction"]


def _keep(df: DataFrame) -> DataFrame:
    return keep_table(df, "predict")


def is_blank(text: Column) -> Column:
    return strip_ws(F.coalesce(text, F.lit(""))) == ""


def text_key(*columns: str) -> Column:
    """16 bytes that stand for the values of ``columns``."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def load_model(spark: SparkSession, root: str, version: str = DEFAULT_VERSION):
    """(features, coefficients) of a ``version`` of which only the weights are kept:
    its features are fitted on the training examples again."""
    fitted = mdl.fit_vocabulary(ex.train_exclude_test(read_table(spark, root, "stored_notifications")), _keep)
    coefficients = _keep(read_table(spark, root, "model_coefficients").where(F.col("version") == version)
                         .select("block", "term", "weight"))
    return fitted, coefficients


def load_saved(spark: SparkSession, model_path: str):
    """(features, coefficients, lower, upper) of a trained model, for :func:`predict`.
    ``model_path``: as in its run-log entry. Models of many groups share their
    tables; the path of such a one ends with its partition, as ``coefficients/seq=7``."""
    folder, _, name = model_path.rpartition("/")
    part = ""
    if name.startswith("seq="):
        folder, part = folder.rpartition("/")[0], f"/{name}"
    run = spark.read.parquet(f"{folder}/model_runs{part}").first()
    fitted = mdl.FittedFeatures(spark.read.parquet(f"{folder}/vocabulary{part}"), spark.read.parquet(f"{folder}/categories{part}"), run["rows"])
    coefficients = spark.read.parquet(f"{folder}/coefficients{part}").select("block", "term", "weight")
    return fitted, coefficients, run["unknown_lower_bound"], run["unknown_upper_bound"]


def load_registered(registry: DataFrame, model_key: str = "default", version: str | None = None):
    """The model that the run log has for ``version``, or the last one registered."""
    resolved, _ = registry_resolve(registry.where(F.col("model_key") == model_key), version)
    found = resolved.first()
    if found is None:
        raise LookupError(f"no model {model_key} {version or ''} is registered")
    return load_saved(registry.sparkSession, found["model_path"])


def predict(rows: DataFrame, fitted, coefficients: DataFrame, lower: float = DEFAULT_LOWER,
            upper: float = DEFAULT_UPPER) -> DataFrame:
    """Prediction of every row of ``rows`` (id, app_name, text): id, label, confidence,
    transaction and probability.

    Normalisation, scoring and extraction run once per distinct non-blank
    (text, app_name); rows get their result by an equi-join.
    """
    check_bounds(lower, upper)
    keys = ("text", "app_name")
    rows = rows.withColumn("app_name", F.coalesce("app_name", F.lit(""))).withColumn("text", F.coalesce("text", F.lit("")))
    # Texts of up to thousands of characters are known by their hash. Blank ones
    # have none, so however many there are they stay out of the join. The join moves
    # ids and keys, not texts.
    rows = rows.withColumn("tkey", F.when(~is_blank(F.col("text")), text_key(*keys)))
    texts = _keep(rows.where("tkey is not null").select(*keys).distinct()
                  .select(text_key(*keys).alias("tkey"), "app_name", normalize_text("text").alias("norm")))
    scored = mdl.linear_probability(texts, fitted, coefficients, ("tkey", "norm"))
    p = F.col("probability")
    label = resolve_label(p, lower, upper)
    per_text = scored.select(
        "tkey", "probability", label.alias("label"), confidence(p).alias("confidence"),
        F.when(label == FINANCIAL, transaction_struct(padded(F.col("norm")))).alias("transaction"))
    joined = rows.select("id", "tkey").join(per_text, "tkey", "left")
    blank = F.col("tkey").isNull()
    return joined.select(
        "id", F.when(blank, F.lit(UNKNOWN)).otherwise(F.col("label")).alias("label"),
        F.when(blank, F.lit(0.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(blank, F.lit(None)).otherwise(F.col("transaction")).cast(TRANSACTION_TYPE).alias("transaction"), "probability")


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_records")
    return feed.select(parse_id("id").alias("id"), "app_name", "text").where(F.col("id").isNotNull())


def predict_notifications(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Scored table of every landed row with a valid id, written and read back."""
    fitted, coefficients = load_model(spark, root, version)
    path = f"{new_run_dir(spark, 'predict')}/predictions"
    predict(valid_feed(spark, root), fitted, coefficients).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*PREDICTION_COLUMNS)


def predict_guard(spark: SparkSession, root: str) -> DataFrame:
    """Blank landed texts: 'unknown', confidence 0.0, no transaction, unscored."""
    feed = read_table(spark, root, "feed_records")
    return feed.where(is_blank(F.col("text"))).select(
        "id", F.lit(UNKNOWN).alias("label"), F.lit(0.0).alias("confidence"),
        F.lit(None).cast(TRANSACTION_TYPE).alias("transaction"))


def prediction_json(predictions: DataFrame) -> DataFrame:
    """(id, json): label, confidence and transaction, completion as isCompleted
    (JSON true / false, or the string "unknow")."""
    tx = F.col("transaction")
    rest = F.to_json(F.struct(tx["value"].alias("value"), tx["direction"].alias("direction"),
                              tx["is_pix"].alias("is_pix"), tx["card_type"].alias("card_type"),
                              tx["card_last4"].alias("card_last4"), tx["card_label"].alias("card_label")),
                     {"ignoreNullFields": "false"})
    completed = (F.when(tx["is_completed"] == "true", F.lit("true"))
                 .when(tx["is_completed"] == "false", F.lit("false")).otherwise(F.lit('"unknow"')))
    tx_json = F.when(tx.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('{"isCompleted":'), completed, F.lit(","), F.substring(rest, 2, 1 << 30)))
    head = F.to_json(F.struct("label", "confidence"), {"ignoreNullFields": "false"})
    body = F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"transaction":'), tx_json, F.lit("}"))
    return predictions.select("id", body.alias("json"))


def prediction_json_table(spark: SparkSession, root: str) -> DataFrame:
    return prediction_json(predict_notifications(spark, root))


def predict_rules(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Holdout scores of ``version`` with transaction fields where financial."""
    stored = read_table(spark, root, "stored_notifications")
    tests = (stored.where(F.col("dataset").isin("financial", "not_financial") & (F.col("split") == "test"))
             .select(parse_id("id").alias("id"), "dataset", F.coalesce("text", F.lit("")).alias("text"))
             .where(F.col("id").isNotNull())
             .groupBy("id").agg(F.min_by("text", F.struct("dataset", "text")).alias("text")))
    scores = read_table(spark, root, "holdout_scores").where(F.col("version") == version)
    label = resolve_label(F.col("probability"))
    tx = F.when(label == FINANCIAL, transaction_struct(padded(normalize_text("text"))))
    return scores.join(tests, "id").select("id", label.alias("label"), tx.cast(TRANSACTION_TYPE).alias("transaction"))
