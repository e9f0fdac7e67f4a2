"""Streams over landed files give the batch results, whatever the trigger
sizes, and a restart from the checkpoint stores nothing twice."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from avisos.plans import streams, sync
from avisos.session import new_run_dir
from avisos.sources.stored import stored_ids
from avisos.sources.tables import SCHEMAS, read_table
from avisos.streaming.feeds import landed_stream
from tests.conftest import data_root


def _land(table_path: str, folder: str, batches: list[int]) -> None:
    """One Parquet file per landing batch, modification times in batch order."""
    table = pq.read_table(table_path)
    for b in batches:
        path = os.path.join(folder, f"batch-{b:05d}.parquet")
        pq.write_table(table.filter(pc.equal(table["batch_id"], b)), path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sync_stream_restarts_and_equals_batch(spark):
    root = data_root("sf0.001")
    feed_path = os.path.join(root, "feed_records.parquet")
    batches = sorted(pq.read_table(feed_path, columns=["batch_id"])["batch_id"].unique().to_pylist())
    land = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    run = new_run_dir(spark, "sync_stream_test")
    stored = read_table(spark, root, "stored_notifications")
    state = read_table(spark, root, "sync_state")
    sink = streams.sync_sink(spark, f"{run}/sink")

    half = len(batches) // 2
    _land(feed_path, land, batches[:half])
    first = landed_stream(spark, land, SCHEMAS["feed_records"], max_files_per_trigger=4)
    streams.start_sync_stream(first, stored, state, sink, f"{run}/checkpoint").awaitTermination()
    _land(feed_path, land, batches[half:])
    again = landed_stream(spark, land, SCHEMAS["feed_records"], max_files_per_trigger=7)
    streams.start_sync_stream(again, stored, state, sink, f"{run}/checkpoint").awaitTermination()

    # The newest batch waited for more files; none will come.
    streams.sync_landed(sink, stored_ids(stored), state)
    streamed = sink.read("stored")
    batch = sync.sync_feeds(spark, root)
    cols = ["dataset", "split", "batch_id", "id", "app_name", "text", "is_financial_transaction"]
    assert streamed.count() == streamed.select("dataset", "id").distinct().count()
    assert _rows(streamed, cols) == _rows(batch, cols)

    # A third start finds nothing new: no micro-batch, no rows.
    streams.start_sync_stream(landed_stream(spark, land, SCHEMAS["feed_records"]), stored, state, sink,
                              f"{run}/checkpoint").awaitTermination()
    assert sink.read("stored").count() == batch.count()


def test_extract_stream_equals_row_wise_extraction(spark):
    root = data_root("sf0.001")
    streamed = streams.extract_stream(spark, root)
    feed = read_table(spark, root, "feed_records")
    expected = streams.financial_extraction(feed)
    assert _rows(streamed, streams.EXTRACT_COLUMNS) == _rows(expected, streams.EXTRACT_COLUMNS)


def test_epoch_sink_shows_committed_attempts_only(spark):
    run = new_run_dir(spark, "epoch_sink_test")
    sink = streams.prediction_sink(spark, f"{run}/sink")
    rows = spark.createDataFrame([(1, "unknown", 0.0, None), (2, "unknown", 0.0, None)],
                                 streams.PREDICTION_SCHEMA)
    assert sink.read("predictions").count() == 0
    sink.write(0, {"predictions": rows})
    # An attempt that failed before its commit: files present, never committed.
    rows.write.parquet(f"{run}/sink/predictions/epoch=1/attempt=afailed")
    assert sink.is_committed(0) and not sink.is_committed(1)
    assert sorted(r["id"] for r in sink.read("predictions").collect()) == [1, 2]
