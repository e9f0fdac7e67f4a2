"""The model run log: an append-only table of registrations.

Decisions that a mutable registry file would take one at a time are
expressed over the whole log: an entry is accepted when its version is valid
and it is either the first valid entry of its (model_key, version) or says
overwrite; the current entry of a version is its accepted entry with the
largest seq. All steps are aggregates and joins keyed by (model_key, version),
so a hot model key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from avisos.functions.versions import model_name, normalise_version, version_valid


def version_check(registry: DataFrame) -> DataFrame:
    """(seq, version, normalised, valid, name) of every run-log row."""
    return registry.select("seq", "version", normalise_version("version").alias("normalised"),
                           version_valid("version").alias("valid"), model_name("version").alias("name"))


def registration_status(registry: DataFrame) -> DataFrame:
    """Adds ``normalised`` and ``status`` (accepted / duplicate / invalid)."""
    rows = registry.withColumn("normalised", normalise_version("version"))
    first = (rows.where(F.col("normalised").isNotNull())
             .groupBy("model_key", "normalised").agg(F.min("seq").alias("_first")))
    rows = rows.join(first, ["model_key", "normalised"], "left")
    status = (F.when(F.col("normalised").isNull(), F.lit("invalid"))
              .when((F.col("seq") == F.col("_first")) | F.coalesce(F.col("overwrite"), F.lit(False)),
                    F.lit("accepted"))
              .otherwise(F.lit("duplicate")))
    return rows.withColumn("status", status).drop("_first")


def registry_latest(registry: DataFrame) -> DataFrame:
    """Current entry per (model_key, normalised version): last accepted seq."""
    accepted = registration_status(registry).where(F.col("status") == "accepted")
    cols = ["seq", "name", "model_path", "metadata_path", "trained_at", "dataset_rows"]
    latest = (accepted.groupBy("model_key", "normalised")
              .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("e")))
    return latest.select("model_key", F.col("normalised").alias("version"), *[F.col(f"e.{c}").alias(c) for c in cols])


def registry_list(latest: DataFrame) -> DataFrame:
    """Position of each current entry in its key, newest training time text
    first (null → ''), then version descending."""
    order = Window.partitionBy("model_key").orderBy(F.desc(F.coalesce("trained_at", F.lit(""))), F.desc("version"))
    return latest.select("model_key", "version", "trained_at",
                         F.row_number().over(order).cast("int").alias("position"))


def registry_resolve(registry: DataFrame, version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Model per key: the requested version, or else the last registered one.
    Returns (resolved, errors) where errors lists keys without a match."""
    keys = registry.select("model_key").distinct()
    if version is not None:
        wanted = registry.sparkSession.createDataFrame([(version,)], "v string").select(
            normalise_version("v").alias("version"))
        found = registry_latest(registry).join(F.broadcast(wanted), "version")
        resolved = found.select("model_key", "version", "seq", "model_path")
    else:
        accepted = registration_status(registry).where(F.col("status") == "accepted")
        last = accepted.groupBy("model_key").agg(
            F.max_by(F.struct("normalised", "seq", "model_path"), F.col("seq")).alias("e"))
        resolved = last.select("model_key", F.col("e.normalised").alias("version"), F.col("e.seq").alias("seq"),
                               F.col("e.model_path").alias("model_path"))
    errors = keys.join(resolved, "model_key", "left_anti").withColumn(
        "error", F.lit("no registered model" if version is None else f"version {version} is not registered"))
    return resolved, errors


def registry_with_eval(latest: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Current entries with their newest evaluation (by time, then eval_id)."""
    evals = (evaluations.withColumn("version", normalise_version("version")).where(F.col("version").isNotNull())
             .groupBy("model_key", "version")
             .agg(F.max_by(F.struct("report_path", "evaluated_at"), F.struct("evaluated_at", "eval_id")).alias("e")))
    return (latest.join(evals, ["model_key", "version"], "left")
            .select("model_key", "version", "seq", F.col("e.report_path").alias("evaluation_path"),
                    F.col("e.evaluated_at").alias("evaluated_at")))


def register_entries(registry: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide new ``entries`` (entry_order, model_key, version, trained_at,
    dataset_rows, overwrite) against the run log.

    Returns (accepted rows with their new seq and name, refusals with reason).
    Accepted entries get seq values above every existing seq, in entry order.
    """
    base = registry.select("model_key", "version", "seq", "overwrite")
    offset = int(registry.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_max")).first()["_max"])
    candidates = entries.select("entry_order", "model_key", "version", "trained_at", "dataset_rows",
                              F.coalesce("overwrite", F.lit(False)).alias("overwrite"),
                              (F.lit(offset) + F.col("entry_order")).alias("seq"))
    combined = base.unionByName(candidates.select("model_key", "version", "seq", "overwrite"))
    decided = registration_status(combined).join(candidates.select("seq", "entry_order"), "seq")
    accepted_seq = decided.where(F.col("status") == "accepted").select("entry_order")
    order = Window.orderBy("entry_order")
    accepted = (candidates.join(accepted_seq, "entry_order")
                .withColumn("seq", (F.lit(offset) + F.row_number().over(order)).cast("bigint"))
                .withColumn("name", model_name("version"))
                .withColumn("version", normalise_version("version")))
    refused = decided.where(F.col("status") != "accepted").select(
        "entry_order", "model_key", "version", F.col("status").alias("reason"))
    return accepted, refused
