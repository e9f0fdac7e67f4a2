"""Reports that watch the landing tool, the sync and the models in daily use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from avisos.functions.records import id_status, parse_id, utc_day
from avisos.functions.scores import BINARY_THRESHOLD, DEFAULT_LOWER, DEFAULT_UPPER, resolve_label
from avisos.operators.metrics import evaluation_metrics
from avisos.plans.sync import read_state, read_stored, run_sync
from avisos.session import new_run_dir
from avisos.sources.pages import judge_pages
from avisos.sources.stored import stored_ids
from avisos.sources.tables import read_table


def quarantine_counts(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Quarantined pages and records per feed, UTC day, kind and reason."""
    status = id_status("id")
    landed = feed.select("feed", "fetched_at", F.lit("record").alias("kind"),
                         F.when(status == "blank", "missing_id").when(status == "invalid", "invalid_id").alias("reason"))
    rows = judge_pages(pages).select("feed", "fetched_at", "kind", "reason").unionByName(landed)
    return (rows.where("reason is not null").groupBy("feed", utc_day("fetched_at").alias("day"), "kind", "reason")
            .agg(F.count("*").alias("n")))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_counts(read_table(spark, root, "feed_pages"), read_table(spark, root, "feed_records"))


def repeated_deliveries(feed: DataFrame) -> DataFrame:
    """Records per feed and UTC day, and how many of them had been delivered before:
    with the text of the delivery before (unchanged) or with another (edited).

    Rows without a valid id are left out; a null text is an empty one.
    """
    rows = feed.select("feed", parse_id("id").alias("id"), "fetched_at", "batch_id", "page", "pos", F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag("text").over(Window.partitionBy("feed", "id").orderBy("fetched_at", "batch_id", "page", "pos", "text"))
    return (rows.where("id is not null").withColumn("before", before).groupBy("feed", utc_day("fetched_at").alias("day"))
            .agg(F.count("*").alias("records"), F.count_if(F.col("text") == F.col("before")).alias("unchanged"),
                 F.count_if(F.col("text") != F.col("before")).alias("edited")))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return repeated_deliveries(read_table(spark, root, "feed_records"))


def daily_scores(log: DataFrame) -> DataFrame:
    """Per version and UTC day: predictions, their mean and the share left undecided."""
    p = F.col("probability")
    return (log.where(p.isNotNull()).groupBy("version", utc_day("scored_at").alias("day"))
            .agg(F.count("*").alias("n"), F.avg(p).alias("mean_probability"),
                 (F.count_if((p > DEFAULT_LOWER) & (p < DEFAULT_UPPER)) / F.count("*")).alias("unknown_share")))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    return daily_scores(read_table(spark, root, "prediction_log"))


def accuracy_in_use(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Metrics per version over notifications scored before their first label came.

    An id's truth is its latest label; ids whose latest labels disagree don't count.
    """
    labelled = feed.where(F.col("feed").isin("financial", "not_financial")).select(
        parse_id("id").alias("id"), (F.col("feed") == "financial").cast("int").alias("label"), "fetched_at").where("id is not null")
    per_time = labelled.groupBy("id", "fetched_at").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    truth = (per_time.groupBy("id").agg(F.min("fetched_at").alias("first_label"), F.max_by(F.struct("low", "high"), "fetched_at").alias("latest"))
             .where("latest.low = latest.high").select("id", "first_label", F.col("latest.low").alias("label")))
    scored = (log.where("probability is not null").join(truth, "id").where("scored_at < first_label").groupBy("version", "id", "label")
              .agg(F.max_by("probability", F.struct("scored_at", "prediction_id")).alias("probability")))
    return evaluation_metrics(scored, ["version"]).select(
        "version", F.col("rows").alias("n"), "accuracy", "precision", "recall", "f1", "coverage", "selective_accuracy", "unknown_rate")


def live_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_in_use(read_table(spark, root, "prediction_log"), read_table(spark, root, "feed_records"))


def best_bounds(scores: DataFrame, wanted: float = 0.99) -> DataFrame:
    """Per version the bounds, in hundredths, that decide most rows while the share
    of decided rows that are right is at least ``wanted``.

    Rows are first counted per hundredth, so the pairs of bounds are compared on
    at most 101 counts a version.
    """
    steps = F.array(*[F.lit(k / 100) for k in range(101)])
    p = F.col("probability")
    known = scores.where(p.isNotNull())
    # The largest upper bound a row reaches, and the smallest lower bound it stays within.
    reach = F.size(F.filter(steps, lambda s: s <= p)) - 1
    within = F.lit(101) - F.size(F.filter(steps, lambda s: s >= p))
    counts = known.groupBy("version", reach.alias("reach"), within.alias("within")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positive"), F.count_if(F.col("label") == 0).alias("negative"))
    above = counts.where("reach >= 0").select("version", "n", "positive", F.explode(F.sequence(F.lit(0), "reach")).alias("upper"))
    below = counts.where("within <= 100").select("version", "n", "negative", F.explode(F.sequence("within", F.lit(100))).alias("lower"))
    high = above.groupBy("version", "upper").agg(F.sum("n").alias("n_high"), F.sum("positive").alias("right_high"))
    low = below.groupBy("version", "lower").agg(F.sum("n").alias("n_low"), F.sum("negative").alias("right_low"))
    total = known.groupBy("version").agg(F.count("*").alias("rows"))
    pairs = (total.select("version", "rows", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("lower"))
             .select("*", F.explode(F.sequence(F.col("lower") + 1, F.lit(100))).alias("upper"))
             .join(high, ["version", "upper"], "left").join(low, ["version", "lower"], "left").fillna(0)
             .select("version", "lower", "upper", (F.col("n_high") + F.col("n_low")).alias("covered"),
                     (F.col("right_high") + F.col("right_low")).alias("correct")))
    fit = pairs.where((F.col("covered") > 0) & (F.col("correct") / F.col("covered") >= wanted))
    best = fit.groupBy("version").agg(F.max(F.struct("covered", "correct", "upper", (-F.col("lower")).alias("down"))).alias("b"))
    bound = lambda place: F.get(steps, place)
    return total.join(best, "version", "left").select(
        "version", "rows", bound(-F.col("b.down")).alias("lower_bound"), bound(F.col("b.upper")).alias("upper_bound"),
        F.coalesce("b.covered", F.lit(0)).cast("bigint").alias("covered"), F.coalesce("b.correct", F.lit(0)).cast("bigint").alias("correct"))


def tune_bounds(spark: SparkSession, root: str) -> DataFrame:
    return best_bounds(read_table(spark, root, "holdout_scores"))


def compare_versions(scores: DataFrame) -> DataFrame:
    """Each two versions on the ids both scored: which is right, and how many labels differ."""
    label = resolve_label(F.col("probability"))
    last = (scores.where("probability is not null").groupBy("version", "id")
            .agg(F.max(F.struct("scored_at", "probability", "label")).alias("s")).select("version", "id", "s.probability", "s.label")
            .select("version", "id", ((F.col("probability") >= BINARY_THRESHOLD).cast("int") == F.col("label")).alias("right"), label.alias("said")))
    side = lambda name: last.select("id", *[F.col(c).alias(f"{c}_{name}") for c in ("version", "right", "said")])
    a, b = F.col("right_a"), F.col("right_b")
    count: dict[str, Column] = {"both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b,
                                "label_changes": F.col("said_a") != F.col("said_b")}
    return (side("a").join(side("b"), "id").where("version_a < version_b").groupBy("version_a", "version_b")
            .agg(F.count("*").alias("n"), *[F.count_if(c).alias(name) for name, c in count.items()]))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return compare_versions(read_table(spark, root, "holdout_scores"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed ids that the mark had passed and that were never stored, with how many
    batches after their due one they came."""
    feed, stored, state = (read_table(spark, root, x) for x in ("feed_records", "stored_notifications", "sync_state"))
    run = run_sync(spark, feed, stored, state, new_run_dir(spark, "sync"))
    columns = ["dataset", "batch_id", F.coalesce("highest_synced_id", F.lit(0)).alias("mark")]
    marks = state.select(*columns).unionByName(read_state(spark, run).select(*columns))
    order = Window.partitionBy("dataset").orderBy("batch_id")
    # One small table of batches: the mark before each, and its place in the dataset's line.
    marks = marks.select("dataset", "batch_id", "mark", F.lag("mark", 1, 0).over(order).alias("before"), F.row_number().over(order).alias("place"))
    landed = feed.select(F.col("feed").alias("dataset"), "batch_id", parse_id("id").alias("id")).where("id is not null").distinct()
    late = (landed.join(marks.select("dataset", "batch_id", "before", "place"), ["dataset", "batch_id"]).where("before > 0 and id <= before")
            .join(stored_ids(stored).unionByName(read_stored(spark, run).select("dataset", "id")), ["dataset", "id"], "left_anti"))
    steps = marks.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("steps"))
    due = F.get(F.filter("steps", lambda s: s["mark"] >= F.col("id")), F.lit(0))["place"]
    return late.join(steps, "dataset").select("dataset", "batch_id", "id", (F.col("place") - due).cast("bigint").alias("batches_late"))
