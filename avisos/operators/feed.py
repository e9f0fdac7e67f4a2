"""Operators on landed feed rows: sync state, id mark, de-duplication,
persisted-id anti-join and page audit.

Ids are validated once (``valid_feed_rows``); ``dataset`` is the feed a row
was requested from. De-duplication is an aggregate with ``max_by`` rather than
a window, so a re-delivered id (or a hot app) is combined map-side before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from avisos.functions.records import DATASETS, empty_if_null

# Value and type of a state field that was never written.
STATE_DEFAULTS = {
    "highest_synced_id": (0, "bigint"),
    "terminal_page_last_id": (0, "bigint"),
    "last_page_synced": (0, "int"),
    "holdout_remainder": (0.0, "double"),
}


def dataset_frame(spark: SparkSession) -> DataFrame:
    """The three datasets, in sync order."""
    return spark.createDataFrame(pa.table({"dataset": DATASETS, "dataset_order": pa.array(range(len(DATASETS)), pa.int32())}))


def sync_state_latest(state: DataFrame) -> DataFrame:
    """Newest state row per dataset (largest batch_id), defaults for nulls.

    One row for each of the three datasets; ``last_batch_id`` is the newest
    recorded batch, null when the dataset has no state yet.
    """
    spark = state.sparkSession
    cols = ["highest_synced_id", "terminal_page_last_id", "last_page_synced",
            "holdout_remainder", "updated_at"]
    newest = (state.groupBy("dataset")
              .agg(F.max("batch_id").alias("last_batch_id"),
                   F.max_by(F.struct(*cols), F.col("batch_id")).alias("s")))
    joined = dataset_frame(spark).join(newest, "dataset", "left")
    out = [F.col("dataset")]
    for c in cols[:-1]:
        value, kind = STATE_DEFAULTS[c]
        out.append(F.coalesce(F.col(f"s.{c}"), F.lit(value).cast(kind)).alias(c))
    out += [F.col("s.updated_at").alias("updated_at"), F.col("last_batch_id"), F.col("dataset_order")]
    return joined.select(*out)


def passes_mark(id_col, mark_col):
    """True when the mark is not positive or the id is above it."""
    return (mark_col <= 0) | (id_col > mark_col)


def incremental_filter(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Valid rows newer than their dataset's stored mark (late rows dropped)."""
    marks = F.broadcast(latest.select("dataset", F.col("highest_synced_id").alias("_mark")))
    return valid.join(marks, "dataset").where(passes_mark(F.col("id"), F.col("_mark"))).drop("_mark")


def dedup_last(valid: DataFrame) -> DataFrame:
    """One row per (dataset, id): the last arrival by (batch_id, page, pos)."""
    arrival = F.struct("batch_id", "page", "pos")
    kept = (valid.groupBy("dataset", "id")
            .agg(F.max_by(F.struct("batch_id", "page", "pos", "app_name", "text"), arrival).alias("r")))
    return kept.select("dataset", "id", "r.batch_id", "r.page", "r.pos",
                       empty_if_null("r.app_name").alias("app_name"),
                       empty_if_null("r.text").alias("text"))


def anti_persisted(valid: DataFrame, persisted_ids: DataFrame) -> DataFrame:
    """Distinct (dataset, id) of landed rows not yet stored in that dataset."""
    return valid.select("dataset", "id").distinct().join(persisted_ids, ["dataset", "id"], "left_anti")


def high_water(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """New id mark per dataset after reading the rows above the current mark."""
    passing = incremental_filter(valid, latest)
    agg = passing.groupBy("dataset").agg(F.max("id").alias("_max"), F.count(F.lit(1)).alias("kept"))
    return (latest.join(agg, "dataset", "left")
            .select("dataset", F.col("highest_synced_id").alias("mark"),
                    F.greatest(F.col("highest_synced_id"), F.coalesce(F.col("_max"), F.col("highest_synced_id"))).alias("new_mark"),
                    F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept")))


def page_audit(valid: DataFrame, latest: DataFrame, page_size: int = 200) -> DataFrame:
    """Per landed page: size, first/last/largest id, order, and the page where
    paging would have stopped (short page, or old descending page)."""
    pages = (valid.distinct()
             .groupBy("feed", "batch_id", "page")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.min_by("id", "pos").alias("first_id"),
                  F.max_by("id", "pos").alias("last_id"),
                  F.max("id").alias("max_id")))
    marks = F.broadcast(latest.select(F.col("dataset").alias("feed"), F.col("highest_synced_id").alias("_mark")))
    pages = pages.join(marks, "feed", "left").withColumn("_mark", F.coalesce("_mark", F.lit(0)))
    descending = (F.col("rows") < 2) | (F.col("first_id") >= F.col("last_id"))
    stop = (F.col("rows") < page_size) | ((F.col("_mark") > 0) & descending & (F.col("max_id") <= F.col("_mark")))
    pages = pages.withColumn("descending", descending).withColumn("stop", stop)
    w = Window.partitionBy("feed", "batch_id")
    pages = pages.withColumn("stop_page", F.min(F.when(F.col("stop"), F.col("page"))).over(w))
    return pages.select("feed", "batch_id", "page", "rows", "first_id", "last_id", "max_id",
                        "descending", "stop", "stop_page",
                        F.coalesce(F.col("page") > F.col("stop_page"), F.lit(False)).alias("beyond"))
