"""Reports over distinct financial notifications and their extracted fields.

``transaction_facts`` keeps one row per financial notification id (its last
arrival) with the extracted fields; the reports aggregate it per app, day,
direction or card. Amount totals are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.functions import extraction as X
from avisos.functions.records import parse_id, utc_day
from avisos.functions.scores import ratio
from avisos.functions.text import normalize_text, padded
from avisos.sources.tables import read_table

FACT_COLUMNS = ["id", "app_name", "value", "direction", "is_completed", "is_pix", "card_type", "card_last4",
                "card_label", "fetched_at"]


def transaction_facts_of(feed: DataFrame) -> DataFrame:
    """One row per valid financial id: last arrival and its transaction fields."""
    rows = (feed.where(F.col("feed") == "financial").withColumn("id", parse_id("id"))
            .where(F.col("id").isNotNull()))
    last = (rows.groupBy("id")
            .agg(F.max_by(F.struct("app_name", "text", "fetched_at"), F.struct("batch_id", "page", "pos")).alias("r"))
            .select("id", "r.*"))
    fields = X.transaction_fields(F.col("t"))
    return (last.withColumn("t", padded(normalize_text("text")))
            .select("id", F.lower(F.trim(F.coalesce("app_name", F.lit("")))).alias("app_name"),
                    *[c.alias(n) for n, c in fields.items()], "fetched_at"))


def transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    return transaction_facts_of(read_table(spark, root, "feed_records"))


def spend_by_app_of(facts: DataFrame) -> DataFrame:
    """Totals of completed transactions. A total beyond 18 digits is null; n and
    max_value still show it."""
    done = facts.where((F.col("is_completed") == "true") & F.col("value").isNotNull()
                       & F.col("direction").isin("income", "expense"))
    return (done.groupBy("app_name", utc_day("fetched_at").alias("day"), "direction")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("value").try_cast("decimal(28,2)")).try_cast("decimal(20,2)").alias("total"),
                 F.max("value").alias("max_value")))


def spend_by_app(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_app_of(transaction_facts(spark, root))


def pix_share_by_app(spark: SparkSession, root: str) -> DataFrame:
    facts = transaction_facts(spark, root)
    counts = facts.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_pix")).alias("n_pix"),
        F.count_if(F.col("is_completed") == "false").alias("n_failed"))
    return counts.select("app_name", "n", "n_pix", ratio(F.col("n_pix"), F.col("n")).alias("pix_share"), "n_failed")


def card_activity(spark: SparkSession, root: str) -> DataFrame:
    facts = transaction_facts(spark, root).where(F.col("card_last4").isNotNull())
    return (facts.groupBy("app_name", "card_last4", "card_type")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_completed") == "false").alias("n_declined"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.array_sort(F.collect_set("card_label")).alias("labels")))
