"""Sync jobs: store new notifications of the three feeds incrementally.

``run_sync`` plans the sync of landed rows (see :mod:`avisos.operators.sync`)
and performs its writes below a run folder in the shared folder:

* ``stored``: new rows appended, partitioned by dataset and split, ordered by
  id (range partitioning keeps the order across files without one task per
  dataset);
* ``sync_state``: one state row per dataset and processed batch;
* ``quarantine``: landed rows whose id is not a valid integer.

The three become visible together, with the run's commit (see
:mod:`avisos.streaming.sinks`).

The other functions are jobs of (spark, root) built on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from avisos.functions.records import DATASETS
from avisos.operators import feed as feed_ops
from avisos.operators.holdout import rank_by_hash
from avisos.operators.sync import STATE_COLUMNS, STORED_COLUMNS, final_state, sync_batches
from avisos.plans import sql_rules as R
from avisos.session import new_run_dir, stored as keep_table
from avisos.sources.stored import stored_ids, valid_feed_rows
from avisos.sources.tables import SCHEMAS, empty_table, read_or_empty, read_table, table_path
from avisos.streaming.sinks import EpochSink


RUNS = "sync runs"  # commits under this name are numbered from 0


@dataclass
class SyncRun:
    sink: EpochSink
    number: int
    latest: DataFrame

    @cached_property
    def written(self) -> int:
        """How many rows the run stored."""
        return self.sink.read("stored").where(F.col("epoch") == self.number).count()


def run_sink(spark: SparkSession, folder: str) -> EpochSink:
    """The parts that sync runs write below ``folder``."""
    return EpochSink(spark, folder, {"stored": STORED_SCHEMA, "sync_state": STATE_SCHEMA, "quarantine": QUARANTINE_SCHEMA})


def run_sync(spark: SparkSession, feed: DataFrame, stored: DataFrame, state: DataFrame,
             run_dir: str, *, skip_recorded: bool = True) -> SyncRun:
    """Sync ``feed`` against the ``stored`` sets (raw stored schema, ids as
    text) and ``state``; writes below ``run_dir``. A run that breaks off leaves
    nothing that readers see, so it can simply be started again."""
    return sync_new(spark, feed, stored_ids(stored), state, run_dir, skip_recorded=skip_recorded)


def sync_new(spark: SparkSession, feed: DataFrame, persisted_ids: DataFrame, state: DataFrame,
             run_dir: str, *, skip_recorded: bool = True) -> SyncRun:
    """:func:`run_sync` against the (dataset, id) of the stored rows. Where a table keeps
    ids as numbers and in order, those up to the id marks are not even read."""
    out = sync_batches(feed, persisted_ids, state, skip_recorded=skip_recorded,
                       materialize=lambda df: keep_table(df, "sync"))
    sink = run_sink(spark, run_dir)
    last = sink.last_epoch(RUNS)
    number = 0 if last is None else last + 1
    ordered = out.stored.repartitionByRange("dataset", "split", "id").sortWithinPartitions("dataset", "split", "id")
    sink.write(number, {"stored": ordered, "sync_state": out.state.select(*STATE_COLUMNS), "quarantine": out.quarantine},
               partition_by={"stored": ["dataset", "split"]}, stream=RUNS)
    return SyncRun(sink, number, out.latest)


def continue_sync(spark: SparkSession, feed: DataFrame, folder: str, stored: DataFrame | None = None,
                  state: DataFrame | None = None) -> SyncRun:
    """Sync ``feed`` into the store at ``folder``, going on from the earlier runs there.

    The first run may start from nothing, or from ``stored`` sets and ``state``
    kept elsewhere; pass these to later runs too. Sets imported into the store (see
    :mod:`avisos.plans.store`) count as stored. Batches recorded by an earlier run are
    skipped.
    """
    stored = empty_table(spark, "stored_notifications") if stored is None else stored
    state = empty_table(spark, "sync_state") if state is None else state
    imported = read_or_empty(spark, f"{folder}/imported", IMPORTED_SCHEMA)
    sink = run_sink(spark, folder)
    ids = stored_ids(stored).unionByName(imported.select("dataset", "id")).unionByName(sink.read("stored").select("dataset", "id"))
    recorded = sink.read("sync_state").select(*STATE_COLUMNS)
    return sync_new(spark, feed, ids, state.select(*STATE_COLUMNS).unionByName(recorded), folder)


STORED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("app_name", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("is_financial_transaction", T.BooleanType()),
    T.StructField("dataset", T.StringType()), T.StructField("split", T.StringType()),
])
IMPORTED_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("split", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("app_name", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("is_financial_transaction", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("highest_synced_id", T.LongType()), T.StructField("terminal_page_last_id", T.LongType()),
    T.StructField("last_page_synced", T.IntegerType()), T.StructField("holdout_remainder", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.StringType()), T.StructField("app_name", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("is_financial_transaction", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("reason", T.StringType()),
])


def read_stored(spark: SparkSession, run: SyncRun) -> DataFrame:
    """Rows a run stored (the written partitions, read back)."""
    return run.sink.read("stored").select(*STORED_COLUMNS)


def read_state(spark: SparkSession, run: SyncRun) -> DataFrame:
    return run.sink.read("sync_state").select(*STATE_COLUMNS)


def _inputs(spark: SparkSession, root: str):
    """Landed rows, stored sets and state; the last two are empty before the first run."""
    return (read_table(spark, root, "feed_records"), *[read_or_empty(spark, table_path(root, name), SCHEMAS[name])
                                                       for name in ("stored_notifications", "sync_state")])


def sync_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Run the sync over all landed batches; the rows it stored."""
    feed, stored, state = _inputs(spark, root)
    run = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    return read_stored(spark, run)


def sync_state_next(spark: SparkSession, root: str) -> DataFrame:
    """The state rows a sync run appends, one per dataset and batch."""
    feed, stored, state = _inputs(spark, root)
    run = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    return read_state(spark, run)


def summarize(spark: SparkSession, run: SyncRun) -> DataFrame:
    stored = read_stored(spark, run)
    written = stored.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("records_written"),
        F.count_if(F.col("split") == "raw").alias("raw_written"),
        F.count_if(F.col("split") == "test").alias("test_written"))
    rejected = (run.sink.read("quarantine").groupBy(F.col("feed").alias("dataset"))
                .agg(F.count(F.lit(1)).alias("rejected")))
    state = final_state(run.latest, read_state(spark, run))
    zero = F.lit(0).cast("bigint")
    return (state.join(written, "dataset", "left").join(rejected, "dataset", "left")
            .orderBy("dataset_order")
            .select("dataset",
                    F.coalesce("records_written", zero).alias("records_written"),
                    F.coalesce("raw_written", zero).alias("raw_written"),
                    F.coalesce("test_written", zero).alias("test_written"),
                    "highest_synced_id", "holdout_remainder",
                    F.coalesce("rejected", zero).alias("rejected")))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per dataset and split, final marks and rejected rows."""
    feed, stored, state = _inputs(spark, root)
    run = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    return summarize(spark, run)


def _stored_after(spark: SparkSession, stored: DataFrame, run: SyncRun) -> DataFrame:
    return with_rows(stored, read_stored(spark, run))


def with_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored sets with the ``rows`` of sync runs."""
    appended = rows.select(
        "dataset", "split", F.col("id").cast("string").alias("id"), "app_name", "text",
        F.when(F.col("is_financial_transaction").isNull(), F.lit(""))
        .when(F.col("is_financial_transaction"), F.lit("true")).otherwise(F.lit("false"))
        .alias("is_financial_transaction"),
        F.current_timestamp().alias("written_at"))
    return stored.unionByName(appended)


def sync_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Sync, add the result to the stored sets and state, sync again: rows the
    second run stores per dataset (always 0). The second run does not skip
    recorded batches, so the id mark and the anti-join alone prove it."""
    feed, stored, state = _inputs(spark, root)
    first = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    stored2 = _stored_after(spark, stored, first)
    state2 = state.unionByName(read_state(spark, first))
    second = run_sync(spark, feed, stored2, state2, new_run_dir(spark, "sync"), skip_recorded=False)
    counts = read_stored(spark, second).groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    return (feed_ops.dataset_frame(spark).join(counts, "dataset", "left").orderBy("dataset_order")
            .select("dataset", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written")))


def sink_append(spark: SparkSession, root: str) -> DataFrame:
    """Append synced rows to the stored sets; sizes per (dataset, split)."""
    feed, stored, state = _inputs(spark, root)
    run = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    before = stored.groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("before"))
    appended = read_stored(spark, run).groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("appended"))
    zero = F.lit(0).cast("bigint")
    return (before.join(appended, ["dataset", "split"], "full")
            .select("dataset", "split", F.coalesce("before", zero).alias("before"),
                    F.coalesce("appended", zero).alias("appended"),
                    (F.coalesce("before", zero) + F.coalesce("appended", zero)).alias("after")))


# --- single steps of the sync, as jobs -----------------------------------------

def sync_state_latest(spark: SparkSession, root: str) -> DataFrame:
    latest = feed_ops.sync_state_latest(read_table(spark, root, "sync_state"))
    return latest.orderBy("dataset_order").select(
        "dataset", "highest_synced_id", "terminal_page_last_id", "last_page_synced",
        "holdout_remainder", "updated_at")


def _valid_and_latest(spark: SparkSession, root: str):
    valid = valid_feed_rows(read_table(spark, root, "feed_records"))
    latest = feed_ops.sync_state_latest(read_table(spark, root, "sync_state"))
    return valid, latest


def incremental_filter(spark: SparkSession, root: str) -> DataFrame:
    valid, latest = _valid_and_latest(spark, root)
    return feed_ops.incremental_filter(valid, latest).select("dataset", "batch_id", "page", "pos", "id")


def dedup_last(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_feed_rows(read_table(spark, root, "feed_records"))
    return feed_ops.dedup_last(valid)


def anti_persisted(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_feed_rows(read_table(spark, root, "feed_records"))
    return feed_ops.anti_persisted(valid, stored_ids(read_table(spark, root, "stored_notifications")))


def high_water(spark: SparkSession, root: str) -> DataFrame:
    valid, latest = _valid_and_latest(spark, root)
    return feed_ops.high_water(valid, latest.orderBy("dataset_order"))


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    valid, latest = _valid_and_latest(spark, root)
    return feed_ops.page_audit(valid, latest)


def holdout_plan(spark: SparkSession, root: str) -> DataFrame:
    """Holdout size and carry per labelled dataset and batch of a sync run."""
    feed, stored, state = _inputs(spark, root)
    return sync_batches(feed, stored_ids(stored), state).plan


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Per (dataset, batch): the floor(20%) distinct ids with the smallest hashes."""
    ids = valid_feed_rows(read_table(spark, root, "feed_records")).select("dataset", "batch_id", "id").distinct()
    labelled = ids.where(F.col("dataset").isin("financial", "not_financial"))
    ks = labelled.groupBy("dataset", "batch_id").agg(F.floor(F.count(F.lit(1)) * F.lit(0.2)).alias("k"))
    ranked = rank_by_hash(labelled.join(ks, ["dataset", "batch_id"]), ["dataset", "batch_id"], "k")
    labelled_out = ranked.select("dataset", "batch_id", "id", "h",
                                 F.when(F.col("in_holdout"), "test").otherwise("raw").alias("split"))
    others = ids.where(~F.col("dataset").isin("financial", "not_financial")).select(
        "dataset", "batch_id", "id", F.sha2(F.concat("dataset", F.lit(":"), F.col("id").cast("string")), 256).alias("h"),
        F.lit("raw").alias("split"))
    return labelled_out.unionByName(others)


__all__ = ["run_sync", "sync_feeds", "sync_state_next", "sync_summary", "sync_rerun", "sink_append",
           "sync_state_latest", "incremental_filter", "dedup_last", "anti_persisted", "high_water",
           "page_audit", "holdout_plan", "holdout_split", "DATASETS"]


# --- reference queries in SQL ------------------------------------------------

SYNC_STATE_LATEST_SQL = R.SYNC_STATE_LATEST

_MARKED_ROWS = f"""
latest AS ({R.SYNC_STATE_LATEST}),
v AS (SELECT feed AS dataset, batch_id, page, pos, {R.valid_id('id')} AS id FROM feed_records),
kept AS (SELECT v.* FROM v JOIN latest l ON l.dataset = v.dataset
         WHERE v.id IS NOT NULL AND (l.highest_synced_id <= 0 OR v.id > l.highest_synced_id))
"""

ROWS_ABOVE_MARK_SQL = f"WITH {_MARKED_ROWS} SELECT dataset, batch_id, page, pos, id FROM kept"

NEW_MARKS_SQL = f"""
WITH {_MARKED_ROWS}
SELECT l.dataset, l.highest_synced_id AS mark,
       greatest(l.highest_synced_id, coalesce(max(k.id), l.highest_synced_id)) AS new_mark,
       count(k.id) AS kept
FROM latest l LEFT JOIN kept k ON k.dataset = l.dataset
GROUP BY l.dataset, l.highest_synced_id
"""

UNSTORED_IDS_SQL = f"""
WITH f AS (SELECT DISTINCT feed AS dataset, {R.valid_id('id')} AS id FROM feed_records),
s AS (SELECT DISTINCT dataset, {R.valid_id('id')} AS id FROM stored_notifications)
SELECT f.dataset, f.id FROM f
WHERE f.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s WHERE s.dataset = f.dataset AND s.id = f.id)
"""

HASH_HOLDOUT_SQL = f"""
WITH ids AS (SELECT DISTINCT feed AS dataset, batch_id, {R.valid_id('id')} AS id FROM feed_records),
h AS (SELECT *, sha256(dataset || ':' || CAST(id AS VARCHAR)) AS h FROM ids WHERE id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, batch_id ORDER BY h, id) AS rn,
             count(*) OVER (PARTITION BY dataset, batch_id) AS n FROM h)
SELECT dataset, batch_id, id, h,
       CASE WHEN dataset IN ('financial', 'not_financial') AND rn <= floor(CAST(0.2 AS DOUBLE) * n)
            THEN 'test' ELSE 'raw' END AS split
FROM r
"""
