"""Stored notification sets and landed feed records with validated ids."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.functions.records import empty_if_null, id_status, parse_id
from avisos.sources.tables import SCHEMAS, empty_table

# The file of each dataset, in the folders raw and test.
CSV_FILES = {"financial": "is_transactions_notifications.csv", "not_financial": "is_not_financial_transaction.csv",
             "not_classified": "not_classified.csv"}


def read_csv_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets kept as CSV files ``<folder>/<raw or test>/<file>``, in the schema of
    stored_notifications. Files that are not there count as empty."""
    sets = [empty_table(spark, "stored_notifications")]
    for split in ("raw", "test"):
        for dataset, name in CSV_FILES.items():
            try:
                rows = spark.read.csv(f"{folder}/{split}/{name}", "id string, app_name string, text string, is_financial_transaction string",
                                      header=True, multiLine=True, escape='"')
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            sets.append(rows.select(F.lit(dataset).alias("dataset"), F.lit(split).alias("split"), "*",
                                    F.lit(None).cast(SCHEMAS["stored_notifications"]["written_at"].dataType).alias("written_at")))
    return reduce(DataFrame.union, sets)


def validate_stored_ids(stored: DataFrame) -> DataFrame:
    """Every stored row with its raw id, id status and parsed id."""
    return stored.select("dataset", "split", F.col("id").alias("raw_id"),
                         id_status("id").alias("status"), parse_id("id").alias("parsed_id"))


def load_stored(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows with a valid id in the notification schema, and rejects.

    Returns ``(rows, rejects)``. Rows keep repeats; app_name and text null →
    ''; the flag stays text ('true', 'false' or '').
    """
    parsed = stored.withColumn("_pid", parse_id("id"))
    rows = parsed.where(F.col("_pid").isNotNull()).select(
        "dataset", "split", F.col("_pid").alias("id"),
        empty_if_null("app_name").alias("app_name"), empty_if_null("text").alias("text"),
        empty_if_null("is_financial_transaction").alias("is_financial_transaction"))
    rejects = parsed.where(F.col("_pid").isNull()).select(
        "dataset", "split", F.col("id").alias("raw_id"), id_status("id").alias("status"))
    return rows, rejects


def stored_ids(stored: DataFrame) -> DataFrame:
    """Distinct (dataset, id) of stored rows with a valid id, either split."""
    return (stored.select("dataset", parse_id("id").alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def normalize_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows in the notification schema, and rows without a valid id.

    Returns ``(records, rejects)``; records carry all landed columns with id as
    bigint and app_name, text null → ''.
    """
    parsed = feed.withColumn("_pid", parse_id("id"))
    records = (parsed.where(F.col("_pid").isNotNull())
               .withColumn("id", F.col("_pid")).drop("_pid")
               .withColumn("app_name", empty_if_null("app_name"))
               .withColumn("text", empty_if_null("text")))
    rejects = (parsed.where(F.col("_pid").isNull()).drop("_pid")
               .withColumn("reason", F.concat(F.lit("id "), id_status("id"))))
    return records, rejects


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Landed rows with a valid id (bigint), ``dataset`` = the feed."""
    return (feed.withColumn("id", parse_id("id")).where(F.col("id").isNotNull())
            .withColumn("dataset", F.col("feed")))
