"""Streaming jobs over landed feed rows: extraction, scoring and the sync.

Each job has a form that takes a stream DataFrame and folders (to run against
a landing folder) and a (spark, root) form that streams the landed
``feed_records`` table of ``root`` to its end with an available-now trigger
and returns what the stream stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from avisos.functions import extraction as X
from avisos.functions.records import parse_id
from avisos.functions.text import normalize_text, padded
from avisos.operators.sync import STATE_COLUMNS, STORED_COLUMNS, sync_batches
from avisos.plans.prediction import DEFAULT_VERSION, PREDICTION_COLUMNS, load_model, predict
from avisos.plans.sync import QUARANTINE_SCHEMA, STATE_SCHEMA, STORED_SCHEMA
from avisos.session import new_run_dir, stored as keep_table
from avisos.sources.stored import stored_ids
from avisos.sources.tables import SCHEMAS, read_table, table_path
from avisos.streaming.feeds import landed_stream, start_batches, start_file_sink
from avisos.streaming.sinks import EpochSink

EXTRACT_COLUMNS = ["id", "batch_id", "value", "direction", "is_completed", "is_pix", "card_type",
                   "card_last4", "card_label"]


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return landed_stream(spark, table_path(root, "feed_records"), SCHEMAS["feed_records"])


# --- extraction ----------------------------------------------------------------

def financial_extraction(rows: DataFrame) -> DataFrame:
    """Transaction fields of the financial feed rows with a valid id (row-wise)."""
    kept = (rows.where(F.col("feed") == "financial").withColumn("id", parse_id("id"))
            .where(F.col("id").isNotNull()).withColumn("t", padded(normalize_text("text"))))
    fields = X.transaction_fields(F.col("t"))
    return kept.select("id", "batch_id", *[c.alias(n) for n, c in fields.items()])


def start_extract_stream(stream: DataFrame, sink_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    return start_file_sink(financial_extraction(stream), sink_path, checkpoint_path, **trigger)


def extract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed rows through the extraction; the rows it appended."""
    run = new_run_dir(spark, "extract_stream")
    start_extract_stream(_feed_stream(spark, root), f"{run}/transactions", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/transactions").select(*EXTRACT_COLUMNS)


# --- scoring -------------------------------------------------------------------

PREDICTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("transaction", X.TRANSACTION_TYPE)])


def prediction_sink(spark: SparkSession, path: str) -> EpochSink:
    return EpochSink(spark, path, {"predictions": PREDICTION_SCHEMA})


def start_predict_stream(stream: DataFrame, fitted, coefficients: DataFrame, sink: EpochSink,
                         checkpoint_path: str, **trigger) -> StreamingQuery:
    """Score every landed row with a valid id; one committed part per epoch.

    The model (vocabulary, categories, weights) is materialised once before
    the stream starts and joined to every micro-batch.
    """
    def body(batch: DataFrame, epoch: int) -> None:
        if sink.is_committed(epoch):
            return
        rows = batch.select(parse_id("id").alias("id"), "app_name", "text").where(F.col("id").isNotNull())
        sink.write(epoch, {"predictions": predict(rows, fitted, coefficients)})

    return start_batches(stream, body, checkpoint_path, **trigger)


def predict_stream(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Stream the landed rows through the classifier of ``version``."""
    fitted, coefficients = load_model(spark, root, version)
    run = new_run_dir(spark, "predict_stream")
    sink = prediction_sink(spark, f"{run}/sink")
    start_predict_stream(_feed_stream(spark, root), fitted, coefficients, sink,
                         f"{run}/checkpoint").awaitTermination()
    return sink.read("predictions").select(*PREDICTION_COLUMNS)


# --- sync ----------------------------------------------------------------------

LANDED_SCHEMA = SCHEMAS["feed_records"]
BATCHES = "landing batches"  # commits under this name have the last synced batch_id as epoch


def sync_sink(spark: SparkSession, path: str) -> EpochSink:
    return EpochSink(spark, path, {"stored": STORED_SCHEMA, "sync_state": STATE_SCHEMA,
                                   "quarantine": QUARANTINE_SCHEMA, "landed": LANDED_SCHEMA})


def sync_landed(sink: EpochSink, persisted: DataFrame, state: DataFrame, complete_only: bool = False) -> None:
    """Sync the landed batches not yet synced; with ``complete_only`` all but the
    newest, which may still get more files.

    Stored rows, state rows and quarantined rows are committed together.
    """
    done = sink.last_epoch(BATCHES)
    rows = sink.read("landed").drop("epoch")
    rows = rows if done is None else rows.where(F.col("batch_id") > done)
    waiting = [r["batch_id"] for r in rows.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()]
    if complete_only and waiting:
        rows = rows.where(F.col("batch_id") < waiting.pop(0))
    last = waiting[0] if waiting else None
    if last is None:
        return
    ids = persisted.unionByName(sink.read("stored").select("dataset", "id"))
    current = state.select(*STATE_COLUMNS).unionByName(sink.read("sync_state").select(*STATE_COLUMNS))
    out = sync_batches(rows, ids, current, materialize=lambda df: keep_table(df, "sync_stream"))
    ordered = out.stored.repartitionByRange("dataset", "split", "id").sortWithinPartitions("dataset", "split", "id")
    sink.write(last, {"stored": ordered, "sync_state": out.state.select(*STATE_COLUMNS), "quarantine": out.quarantine},
               partition_by={"stored": ["dataset", "split"]}, stream=BATCHES)


def start_sync_stream(stream: DataFrame, stored: DataFrame, state: DataFrame, sink: EpochSink,
                      checkpoint_path: str, **trigger) -> StreamingQuery:
    """Sync landed rows batch by batch, however the files divide them.

    Files land in ascending batch_id, and a batch may span several. So each
    micro-batch first commits its rows as landed, then syncs the batches before
    the newest one, which are complete. The newest waits for more files; when no
    more will come, :func:`sync_landed` without a limit syncs it. A part that
    comes after its batch was synced is quarantined as late.

    ``stored`` (raw stored schema) and ``state`` are the sets and state before
    the stream.
    """
    persisted = keep_table(stored_ids(stored), "sync_stream")

    def body(batch: DataFrame, epoch: int) -> None:
        if not sink.is_committed(epoch):
            late = F.col("batch_id") <= F.lit(sink.last_epoch(BATCHES)).cast("bigint")
            rows = batch.select(*LANDED_SCHEMA.names).withColumn("late", F.coalesce(late, F.lit(False)))
            sink.write(epoch, {"landed": rows.where("not late").drop("late"), "quarantine": rows.where("late").drop("late").withColumn(
                "reason", F.lit("late part of a synced batch")).select(*QUARANTINE_SCHEMA.names)})
        sync_landed(sink, persisted, state, complete_only=True)

    return start_batches(stream, body, checkpoint_path, **trigger)


def sync_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed rows through the sync; the rows it stored."""
    run = new_run_dir(spark, "sync_stream")
    sink = sync_sink(spark, f"{run}/sink")
    stored, state = read_table(spark, root, "stored_notifications"), read_table(spark, root, "sync_state")
    start_sync_stream(_feed_stream(spark, root), stored, state, sink, f"{run}/checkpoint").awaitTermination()
    sync_landed(sink, stored_ids(stored), state)
    return sink.read("stored").select(*STORED_COLUMNS)
