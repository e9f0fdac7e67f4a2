"""Raw feed pages: which are usable, and what becomes of their records."""

import datetime as dt

import pytest

from avisos.plans.monitoring import quarantine_counts
from avisos.sources.pages import judge_pages
from avisos.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 1, 5, 12)


def judged(spark, *bodies, status=200):
    pages = spark.createDataFrame([(k, "financial", "u", 1, NOON, status, b) for k, b in enumerate(bodies)], SCHEMAS["feed_pages"])
    return judge_pages(pages).orderBy("page_file_id", "pos").collect()


@pytest.mark.parametrize("body, reason", [
    ('[{"id":1}] trailing', "bad_json"), ('[{"id":1}][{"id":2}]', "bad_json"), ("[{'id':4}]", "bad_json"), ('[{"id":1', "bad_json"), ("", "bad_json"),
    ('[{"id":1}]]', "bad_json"), ('[{"id":1}]}', "bad_json"), ('[],"x":1', "bad_json"), ('["{\\"id\\":3}"]', "not_records"), ('{"id":1}', "not_records"),
    ("[null]", "not_records")])
def test_bad_pages(spark, body, reason):
    assert [(r.kind, r.reason) for r in judged(spark, body)] == [("page", reason)]


def test_failed_request_and_empty_page(spark):
    assert [r.reason for r in judged(spark, "[]", status=500)] == ["http_status"]
    assert judged(spark, " [] \n") == []


def test_records(spark):
    body = '''\n[{"id":12,"text":"a\\u00e9","is_financial_transaction":true},{"id":" 7 ","text":{"a":1},"app_name":5},{"id":"x"},{"id":1.5},
              {"id":null},{},{"id":"  "},{"id":99999999999999999999}]'''
    rows = judged(spark, body)
    assert [(r.pos, r.id, r.app_name, r.text, r.is_financial_transaction) for r in rows[:2]] == [(0, 12, "", "aé", True), (1, 7, "", "", None)]
    assert [r.reason for r in rows] == [None, None, "invalid_id", "invalid_id", "missing_id", "missing_id", "missing_id", "invalid_id"]


def test_repeated_keys(spark):
    rows = judged(spark, '[{"id":1,"id":2,"text":"a"},{"id":3,"x":{"y":1,"y":2}}]', '[{"id":4}],"body":2', '[{"id":5,"id":6,"x":NaN}]')
    assert [(r.kind, r.id, r.text, r.reason) for r in rows] == [
        ("record", 2, "a", None), ("record", 3, "", None), ("page", None, "", "bad_json"), ("page", None, "", "bad_json")]


def test_quarantine_days_are_utc(spark):
    late = dt.datetime(2026, 1, 5, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, "financial", 1, 0, " ", "", "", True, late), (1, "financial", 1, 1, "5", "", "", True, late)], SCHEMAS["feed_records"])
    pages = spark.createDataFrame([], SCHEMAS["feed_pages"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert [tuple(r) for r in quarantine_counts(pages, feed).collect()] == [("financial", dt.date(2026, 1, 5), "record", "missing_id", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
