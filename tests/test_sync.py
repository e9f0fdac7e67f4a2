"""The incremental sync on small made-up feeds with results worked out by hand."""

import datetime as dt

import pytest
from avisos.plans import streams
from avisos.plans.reports import spend_by_app_of
from avisos.plans.store import import_csv, sync_by_batch
from avisos.plans.sync import continue_sync, read_state, read_stored, run_sync, summarize
from avisos.session import new_run_dir
from avisos.sources.stored import read_csv_sets
from avisos.sources.tables import SCHEMAS, empty_table
from avisos.streaming.feeds import landed_stream

NOW = dt.datetime(2026, 1, 5)


def feed_of(spark, *rows):
    """Landed rows from (batch, feed, page, pos, id, text)."""
    return spark.createDataFrame([(b, f, page, pos, i, "app", text, f == "financial", NOW) for b, f, page, pos, i, text in rows], SCHEMAS["feed_records"])


def state_of(spark, *rows):
    return spark.createDataFrame([("financial", b, mark, None, None, carry, NOW) for b, mark, carry in rows], SCHEMAS["sync_state"])


def test_marks_last_arrivals_holdout_and_state(spark):
    feed = feed_of(spark, (1, "financial", 1, 0, "12", "old"), (1, "financial", 2, 0, " 12 ", "new"), (1, "financial", 1, 1, "10", "late"),
                   (1, "financial", 1, 2, "x1", "bad"), (2, "financial", 1, 0, "11", "late"), (2, "financial", 1, 1, "13", None),
                   (2, "financial", 1, 2, "14", "kept"), (1, "not_classified", 1, 0, "5", "any"))
    stored = spark.createDataFrame([("financial", "raw", "14", "", "", "true", NOW)], SCHEMAS["stored_notifications"])
    run = run_sync(spark, feed, stored, state_of(spark, (-1, 10, 0.7)), new_run_dir(spark, "test"))
    # Batch 1: one new row, 0.2 + 0.7 = 0.9, none held out. Batch 2: one more, 1.1, so one is.
    assert sorted((r.dataset, r.batch_id, r.id, r.split, r.text) for r in read_stored(spark, run).collect()) == [
        ("financial", 1, 12, "raw", "new"), ("financial", 2, 13, "test", ""), ("not_classified", 1, 5, "raw", "any")]
    state = {(r.dataset, r.batch_id): (r.highest_synced_id, r.terminal_page_last_id, r.last_page_synced, round(r.holdout_remainder, 9))
             for r in read_state(spark, run).collect()}
    assert state == {("financial", 1): (12, 12, 2, 0.9), ("financial", 2): (14, 14, 1, 0.1), ("not_classified", 1): (5, 5, 1, 0.0)}
    assert [(r.dataset, r.records_written, r.test_written, r.rejected) for r in summarize(spark, run).collect()] == [
        ("financial", 2, 1, 1), ("not_financial", 0, 0, 0), ("not_classified", 1, 0, 0)]


@pytest.mark.parametrize("files_at_once", [1, 2, None])
def test_stream_of_split_batches_restarts_and_equals_one_sync(spark, tmp_path, files_at_once):
    rows = [(b, "financial", 1, k, str(100 * b + k), f"{b}.{k}") for b in (1, 2, 3) for k in range(6)]
    expected = run_sync(spark, feed_of(spark, *rows), empty_table(spark, "stored_notifications"), empty_table(spark, "sync_state"), new_run_dir(spark, "test"))
    sink = streams.sync_sink(spark, str(tmp_path / "sink"))
    nothing = empty_table(spark, "stored_notifications"), empty_table(spark, "sync_state")
    for part in (0, 1):  # the stream stops in the middle of batch 2
        for k, lines in enumerate([rows[0:4], rows[4:6], rows[6:9], rows[9:12], rows[12:15], rows[15:18]][3 * part:3 * part + 3]):
            feed_of(spark, *lines).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        stream = landed_stream(spark, str(tmp_path / "landed"), SCHEMAS["feed_records"], max_files_per_trigger=files_at_once)
        streams.start_sync_stream(stream, *nothing, sink, str(tmp_path / "checkpoint")).awaitTermination()
    streams.sync_landed(sink, spark.createDataFrame([], "dataset string, id long"), nothing[1])
    columns = ["dataset", "split", "batch_id", "id", "text"]
    assert sorted(map(tuple, sink.read("stored").select(columns).collect())) == sorted(map(tuple, read_stored(spark, expected).select(columns).collect()))
    # A late part of a synced batch, by a stream with a new checkpoint, is quarantined and new batches are stored.
    feed_of(spark, (2, "financial", 1, 9, "999", "late"), (4, "financial", 1, 0, "1000", "new")).coalesce(1).write.parquet(str(tmp_path / "more"))
    streams.start_sync_stream(landed_stream(spark, str(tmp_path / "more"), SCHEMAS["feed_records"]), *nothing, sink, str(tmp_path / "other")).awaitTermination()
    streams.sync_landed(sink, spark.createDataFrame([], "dataset string, id long"), nothing[1])
    assert [r.id for r in sink.read("quarantine").collect()] == ["999"]
    assert sink.read("stored").where("id = 1000").count() == 1


def test_huge_amounts_do_not_stop_the_report(spark):
    rows = [("app", "expense", "true", 1e20), ("app", "expense", "true", 2.5), ("b", "income", "true", 0.1), ("b", "income", "true", 0.2)]
    facts = spark.createDataFrame([(*r, NOW) for r in rows], "app_name string, direction string, is_completed string, value double, fetched_at timestamp")
    assert {r.app_name: (r.n, r.total and float(r.total)) for r in spend_by_app_of(facts).collect()} == {"app": (2, None), "b": (2, 0.3)}


def test_a_store_starts_empty_and_goes_on(spark, tmp_path):
    feed = feed_of(spark, *[(1, "financial", 1, k, str(10 + k), "") for k in range(5)])
    assert continue_sync(spark, feed, str(tmp_path / "store")).written == 5
    assert continue_sync(spark, feed, str(tmp_path / "store")).written == 0
    more = feed.union(feed_of(spark, (2, "financial", 1, 0, "14", ""), (2, "financial", 1, 1, "15", "")))
    run = continue_sync(spark, more, str(tmp_path / "store"))
    assert run.written == 1
    # The commits are known once the store is opened; later steps do not read their files again.
    assert not [f for f in run.sink.read("stored").inputFiles() if "/commits/" in f]


def test_sets_kept_as_csv(spark, tmp_path):
    (tmp_path / "test").mkdir()
    (tmp_path / "test" / "not_classified.csv").write_text('id,app_name,text,is_financial_transaction\n5,app,"two ""quoted""\nlines, one text",\n', encoding="utf-8")
    rows = read_csv_sets(spark, str(tmp_path))
    assert rows.schema == SCHEMAS["stored_notifications"]
    assert [tuple(r) for r in rows.collect()] == [("not_classified", "test", "5", "app", 'two "quoted"\nlines, one text', None, None)]


def test_one_run_per_batch(spark, tmp_path):
    feed = feed_of(spark, *[(1, "financial", 1, k, str(10 + k), "") for k in range(4)], (1, "not_classified", 1, 0, "7", ""),
                   (3, "financial", 1, 0, "12", "late"), (3, "financial", 1, 1, "20", ""))
    runs = sync_by_batch(spark, feed, str(tmp_path / "store")).collect()
    # 4 rows: 0.8, none held out. One more: 1.0, so it is. The feed of not-financial rows stays at the start.
    assert sorted((*r[:5], round(r[5], 9)) for r in runs) == [
        (1, "financial", 4, 0, 13, 0.8), (1, "not_classified", 1, 0, 7, 0.0), (1, "not_financial", 0, 0, 0, 0.0),
        (3, "financial", 0, 1, 20, 0.0), (3, "not_classified", 0, 0, 7, 0.0), (3, "not_financial", 0, 0, 0, 0.0)]
    assert continue_sync(spark, feed.where("batch_id = 1"), str(tmp_path / "store")).written == 0
    assert sync_by_batch(spark, feed.limit(0), str(tmp_path / "none")).count() == 0


def test_imported_sets_count_as_stored(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "is_transactions_notifications.csv").write_text("id,app_name,text,is_financial_transaction\n5,app,  a \\ b ,true\n5,,,\nx,app,bad,true\n", encoding="utf-8")
    store = str(tmp_path / "store")
    rows = import_csv(spark, str(tmp_path), store)
    assert sorted(tuple(r)[2:] for r in rows.collect()) == [(5, "", "", ""), (5, "app", "  a \\ b ", "true")]
    assert [(r.raw_id, r.status) for r in spark.read.parquet(f"{store}/import_rejects").collect()] == [("x", "invalid")]
    assert continue_sync(spark, feed_of(spark, (1, "financial", 1, 0, "5", ""), (1, "financial", 1, 1, "6", "")), store).written == 1
