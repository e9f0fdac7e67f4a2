"""Model reports on made-up scores with results worked out by hand."""

import datetime as dt

from avisos.plans.monitoring import accuracy_in_use, best_bounds, compare_versions, daily_scores, repeated_deliveries
from avisos.sources.tables import SCHEMAS

DAY = [dt.datetime(2026, 1, d) for d in range(1, 9)]


def test_daily_scores(spark):
    log = spark.createDataFrame([(1, "a", 1, 0.35, DAY[0]), (2, "a", 1, 0.5, DAY[0]), (3, "a", 2, None, DAY[0]), (4, "a", 2, 0.9, DAY[1])], SCHEMAS["prediction_log"])
    assert sorted((r.day.day, r.n, round(r.mean_probability, 9), r.unknown_share) for r in daily_scores(log).collect()) == [(1, 2, 0.425, 0.5), (2, 1, 0.9, 0.0)]


def test_only_scores_before_the_first_label_count(spark):
    log = spark.createDataFrame([(1, "a", 1, 0.2, DAY[0]), (2, "a", 1, 0.9, DAY[1]), (3, "a", 1, 0.1, DAY[5]), (4, "a", 2, 0.9, DAY[6]), (5, "a", 3, 0.9, DAY[0])],
                                SCHEMAS["prediction_log"])
    label = lambda feed, i, day: (1, feed, 1, 0, i, "", "", None, day)
    feed = spark.createDataFrame([label("financial", "1", DAY[3]), label("financial", "1", DAY[3]), label("not_financial", "2", DAY[3]),
                                  label("financial", "3", DAY[3]), label("not_financial", "3", DAY[3])], SCHEMAS["feed_records"])
    assert [(r.version, r.n, r.accuracy, r.coverage) for r in accuracy_in_use(log, feed).collect()] == [("a", 1, 1.0, 1.0)]


def test_best_bounds_equal_brute_force(spark):
    rows = [("a", k, int(k % 10 > 4), (k * 37 % 101) / 100 if k % 3 else (k % 10) / 10, DAY[0]) for k in range(200)] + [("b", 1, 1, 0.0, DAY[0]), ("b", 2, 0, 1.0, DAY[0])]
    found = {r.version: tuple(r)[2:] for r in best_bounds(spark.createDataFrame(rows, SCHEMAS["holdout_scores"]), 0.8).collect()}
    steps, best = [k / 100 for k in range(101)], None
    for i, low in enumerate(steps):
        for high in steps[i + 1:]:
            decided = [(p >= high) == bool(y) for v, _, y, p, _ in rows if v == "a" and (p >= high or p <= low)]
            if decided and sum(decided) / len(decided) >= 0.8:
                best = max(best or (0,), (len(decided), sum(decided), high, -low))
    assert found == {"a": (-best[3], best[2], best[0], best[1]), "b": (None, None, 0, 0)}


def test_versions_are_compared_on_shared_ids(spark):
    rows = [("a", 1, 1, 0.9, DAY[0]), ("a", 1, 1, 0.1, DAY[1]), ("a", 2, 0, 0.1, DAY[0]), ("b", 1, 1, 0.6, DAY[0]), ("b", 2, 0, 0.2, DAY[0]), ("b", 3, 0, 0.2, DAY[0])]
    assert [tuple(r) for r in compare_versions(spark.createDataFrame(rows * 2, SCHEMAS["holdout_scores"])).collect()] == [("a", "b", 2, 1, 0, 1, 0, 1)]


def test_repeated_deliveries(spark):
    row = lambda feed, i, text, day, pos=0: (1, feed, 1, pos, i, "", text, None, DAY[day])
    feed = spark.createDataFrame([row("financial", "7", "a", 0), row("financial", " 7 ", "a", 1), row("financial", "7", "A", 1, 1), row("financial", "7", "a", 2),
                                  row("not_financial", "7", "b", 1), row("financial", "8", None, 0), row("financial", "8", "", 0), row("financial", "x", "a", 0)],
                                 SCHEMAS["feed_records"])
    assert {(r.feed, r.day.day, r.records, r.unchanged, r.edited) for r in repeated_deliveries(feed).collect()} == {
        ("financial", 1, 3, 1, 0), ("financial", 2, 2, 1, 1), ("financial", 3, 1, 0, 1), ("not_financial", 2, 1, 0, 0)}
