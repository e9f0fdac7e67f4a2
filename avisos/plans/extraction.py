"""Per-record jobs over landed feed rows: normalisation and field extraction.

Each job reads ``feed_records`` below ``root`` and returns one row per landed
row (repeats kept) with the landed id text. The text is normalised once into
a column; every field is a native expression over that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.functions import extraction as X
from avisos.plans import sql_rules as R
from avisos.functions.records import parse_id, route_dataset, serialize_flag
from avisos.functions.text import compact_ws, normalize_text, padded
from avisos.sources.stored import load_stored as split_stored
from avisos.sources.stored import normalize_records, validate_stored_ids
from avisos.session import new_run_dir
from avisos.sources.tables import read_table


def with_padded_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``t``: the normalised text with a space on each side."""
    return df.withColumn("t", padded(normalize_text(text)))


def _feed_text(spark: SparkSession, root: str) -> DataFrame:
    return with_padded_text(read_table(spark, root, "feed_records").select("id", "text"))


def normalized_text(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_records")
    return feed.select("id", normalize_text("text").alias("norm"))


def compact_text(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_records")
    return feed.select("id", compact_ws("text").alias("compact"))


def amounts(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.extract_amount(F.col("t")).alias("value"))


def amount_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The amount token tried first and its plain decimal form and value."""
    df = _feed_text(spark, root).select(
        "id", F.coalesce(X.amount_token_currency(F.col("t")), X.amount_token_bare(F.col("t"))).alias("raw"))
    df = df.where(F.col("raw").isNotNull()).withColumn("plain", X.amount_plain(F.col("raw")))
    return df.select("id", "raw", "plain", X.amount_value(F.col("plain")).alias("value"))


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("t")
    return _feed_text(spark, root).select(
        "id",
        X.keyword_score(t, X.INCOME_KEYWORDS).alias("income"),
        X.keyword_score(t, X.EXPENSE_KEYWORDS).alias("expense"),
        X.keyword_score(t, X.COMPLETED_KEYWORDS).alias("completed"),
        X.keyword_score(t, X.FAILED_KEYWORDS).alias("failed"))


def directions(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.direction(F.col("t")).alias("direction"))


def completions(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.completion(F.col("t")).alias("is_completed"))


def pix_flags(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.is_pix(F.col("t")).alias("is_pix"))


def card_types(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.card_type(F.col("t")).alias("card_type"))


def card_digits(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.card_last4(F.col("t")).alias("card_last4"))


def card_labels(spark: SparkSession, root: str) -> DataFrame:
    return _feed_text(spark, root).select("id", X.card_label(F.col("t")).alias("card_label"))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """All transaction fields of every landed row, from one normalised text."""
    fields = X.transaction_fields(F.col("t"))
    return _feed_text(spark, root).select("id", *[c.alias(n) for n, c in fields.items()])


def routed_records(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_records")
    routed = route_dataset("is_financial_transaction")
    return feed.select("id", "feed", routed.alias("routed"), (routed == F.col("feed")).alias("agrees"))


def serialized_flags(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "feed_records")
    return feed.select("id", serialize_flag("is_financial_transaction").alias("flag"))


def normalized_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows in the notification schema; rows without a valid id are
    written to a rejects table with the reason."""
    records, rejects = normalize_records(read_table(spark, root, "feed_records"))
    rejects.write.mode("append").parquet(f"{new_run_dir(spark, 'record_normalize')}/rejects")
    return records.select("id", "app_name", "text", "is_financial_transaction")


def validated_stored_ids(spark: SparkSession, root: str) -> DataFrame:
    return validate_stored_ids(read_table(spark, root, "stored_notifications"))


def stored_sets(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with a valid id; blank or invalid ids are written to a
    rejects table with their dataset, split and status."""
    rows, rejects = split_stored(read_table(spark, root, "stored_notifications"))
    rejects.write.mode("append").parquet(f"{new_run_dir(spark, 'load_stored')}/rejects")
    return rows


def financial_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Landed financial rows with a valid id and their transaction fields."""
    feed = read_table(spark, root, "feed_records").where(F.col("feed") == "financial")
    feed = feed.withColumn("id", parse_id("id")).where(F.col("id").isNotNull())
    fields = X.transaction_fields(F.col("t"))
    return with_padded_text(feed).select("id", *[c.alias(n) for n, c in fields.items()])


# --- reference queries in SQL ------------------------------------------------

ID_STATUS_SQL = f"""
SELECT dataset, split, id AS raw_id,
       CASE WHEN id IS NULL OR {R.strip('id')} = '' THEN 'blank'
            WHEN {R.valid_id('id')} IS NOT NULL THEN 'valid' ELSE 'invalid' END AS status,
       {R.valid_id('id')} AS parsed_id
FROM stored_notifications
"""

FLAG_TEXT_SQL = """
SELECT id, CASE WHEN is_financial_transaction IS NULL THEN ''
                WHEN is_financial_transaction THEN 'true' ELSE 'false' END AS flag
FROM feed_records
"""

ROUTED_RECORDS_SQL = """
WITH r AS (
  SELECT id, feed, CASE WHEN is_financial_transaction IS NULL THEN 'not_classified'
                        WHEN is_financial_transaction THEN 'financial' ELSE 'not_financial' END AS routed
  FROM feed_records)
SELECT id, feed, routed, routed = feed AS agrees FROM r
"""

NORMALIZED_RECORDS_SQL = f"""
SELECT {R.valid_id('id')} AS id, coalesce(app_name, '') AS app_name, coalesce(text, '') AS text,
       is_financial_transaction
FROM feed_records WHERE {R.valid_id('id')} IS NOT NULL
"""

STORED_SETS_SQL = f"""
SELECT dataset, split, {R.valid_id('id')} AS id, coalesce(app_name, '') AS app_name,
       coalesce(text, '') AS text, coalesce(is_financial_transaction, '') AS is_financial_transaction
FROM stored_notifications WHERE {R.valid_id('id')} IS NOT NULL
"""

COMPACT_TEXT_SQL = f"""
SELECT id, regexp_replace(regexp_replace(coalesce(text, ''), '{R.WS}+', ' ', 'g'), '^ | $', '', 'g') AS compact
FROM feed_records
"""
