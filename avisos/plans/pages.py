"""Jobs over landed raw feed pages and landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.functions.records import parse_id, sanitize_url
from avisos.operators.keywords import keyword_join
from avisos.session import new_run_dir
from avisos.sources.pages import RECORD_COLUMNS, judge_pages
from avisos.sources.tables import read_table


def ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records of usable pages. Bad pages and records without a valid id are written
    beside them with their reason; each body is parsed once."""
    judged = judge_pages(read_table(spark, root, "feed_pages"))
    path = f"{new_run_dir(spark, 'ingest_pages')}/judged"
    judged.withColumn("good", F.col("reason").isNull()).write.partitionBy("good").parquet(path)
    return spark.read.schema(judged.schema.add("good", "boolean")).parquet(path).where("good").select(*RECORD_COLUMNS)


def sanitized_urls(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "feed_pages")
    return pages.select("page_file_id", sanitize_url("request_url").alias("clean_url"))


def keyword_matches(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every landed row with a valid id against the keyword table."""
    feed = read_table(spark, root, "feed_records")
    rows = (feed.select(parse_id("id").alias("id"), "text").where(F.col("id").isNotNull())
            .withColumn("row", F.monotonically_increasing_id()))
    return keyword_join(rows, read_table(spark, root, "keyword_weights")).select("id", "dictionary", "score", "hits")
