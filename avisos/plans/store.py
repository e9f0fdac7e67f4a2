"""Jobs on a store of notifications that goes on from run to run.

A store is a folder: ``stored``, ``sync_state`` and ``quarantine`` grow with each
sync (see :func:`avisos.plans.sync.continue_sync`), ``imported`` holds sets that
came from CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from avisos.operators.feed import dataset_frame
from avisos.plans.sync import IMPORTED_SCHEMA, continue_sync, read_state, read_stored
from avisos.session import held, new_run_dir, stored as keep_table
from avisos.sources.stored import load_stored, read_csv_sets
from avisos.sources.tables import read_table


def import_csv(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Bring the CSV sets below ``folder`` into ``store``; the imported rows.

    Rows without a valid id go to ``import_rejects``. A store takes one import: a
    second would repeat its rows, so it fails.
    """
    rows, rejects = load_stored(keep_table(read_csv_sets(spark, folder), "import"))
    rows.write.parquet(f"{store}/imported")
    rejects.write.parquet(f"{store}/import_rejects")
    return spark.read.schema(IMPORTED_SCHEMA).parquet(f"{store}/imported")


def sync_by_batch(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Sync the batches of ``feed`` into ``store`` one run after the other, as they
    would land. One row per run and dataset: rows stored by split, and the mark and
    carry after the run."""
    # In the order of the batches, each run reads its own rows and no others.
    feed = keep_table(feed.repartitionByRange("batch_id", "id").sortWithinPartitions("batch_id", "id"), "landed")
    batches = held(feed.select("batch_id").distinct().orderBy("batch_id"))
    run = None
    for batch in batches.collect():
        run = continue_sync(spark, feed.where(F.col("batch_id") == batch["batch_id"]), store)
    runs = batches.crossJoin(dataset_frame(spark).select("dataset"))  # three rows a batch
    if run is None:
        return runs.selectExpr("batch_id", "dataset", "0L raw_written", "0L test_written", "0L highest_synced_id", "0D holdout_remainder")
    written = read_stored(spark, run).groupBy("batch_id", "dataset").agg(
        F.count_if(F.col("split") == "raw").alias("raw"), F.count_if(F.col("split") == "test").alias("test"))
    state = read_state(spark, run).select("batch_id", "dataset", "highest_synced_id", "holdout_remainder")
    so_far = Window.partitionBy("dataset").orderBy("batch_id")
    latest = lambda name: F.coalesce(F.last(name, ignorenulls=True).over(so_far), F.lit(0)).alias(name)
    return (runs.join(written, ["batch_id", "dataset"], "left").join(state, ["batch_id", "dataset"], "left")
            .select("batch_id", "dataset", F.coalesce("raw", F.lit(0)).cast("bigint").alias("raw_written"),
                    F.coalesce("test", F.lit(0)).cast("bigint").alias("test_written"),
                    latest("highest_synced_id"), latest("holdout_remainder")))


def sync_runs(spark: SparkSession, root: str) -> DataFrame:
    """Sync all landed batches one by one into a new store that starts empty."""
    return sync_by_batch(spark, read_table(spark, root, "feed_records"), new_run_dir(spark, "store"))
