"""Run-log jobs: version checks, registration decisions, current entries,
listing, resolution and evaluation links over the model_registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.operators import registry as reg
from avisos.plans import sql_rules as R
from avisos.session import new_run_dir
from avisos.sources.tables import read_table


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def version_normalize(spark: SparkSession, root: str) -> DataFrame:
    return reg.version_check(_registry(spark, root))


def registry_register(spark: SparkSession, root: str) -> DataFrame:
    return reg.registration_status(_registry(spark, root)).select("seq", "model_key", "normalised", "status")


def registry_latest(spark: SparkSession, root: str) -> DataFrame:
    return reg.registry_latest(_registry(spark, root))


def registry_list(spark: SparkSession, root: str) -> DataFrame:
    return reg.registry_list(reg.registry_latest(_registry(spark, root)))


def registry_resolve(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Resolved model per key; keys without a match are written to an error list."""
    resolved, errors = reg.registry_resolve(_registry(spark, root), version)
    errors.write.mode("append").parquet(f"{new_run_dir(spark, 'resolve')}/errors")
    return resolved


def registry_with_eval(spark: SparkSession, root: str) -> DataFrame:
    latest = reg.registry_latest(_registry(spark, root))
    return reg.registry_with_eval(latest, read_table(spark, root, "evaluations"))


def register_model(registry: DataFrame, entries: DataFrame, run_dir: str) -> DataFrame:
    """Append the accepted ``entries`` to the run log below ``run_dir``; refused
    ones go to a refusal report. Returns the run log after the run."""
    spark = registry.sparkSession
    accepted, refused = reg.register_entries(registry, entries)
    refused.write.mode("append").parquet(f"{run_dir}/refused")
    cols = ["seq", "model_key", "version", "name", "trained_at", "dataset_rows"]
    accepted.select(*cols).write.mode("append").parquet(f"{run_dir}/appended")
    return registry.select(*cols).unionByName(spark.read.parquet(f"{run_dir}/appended").select(*cols))


# --- reference queries in SQL ------------------------------------------------

def _normalised_sql(expr: str) -> str:
    t = R.strip(expr)
    n = f"(CASE WHEN starts_with({t}, 'notif-') THEN substr({t}, 7) ELSE {t} END)"
    return f"(CASE WHEN regexp_full_match({n}, '[A-Za-z0-9][A-Za-z0-9._-]*') THEN {n} END)"


VERSION_CHECK_SQL = f"""
WITH r AS (SELECT seq, version, {_normalised_sql('version')} AS normalised FROM model_registry)
SELECT seq, version, normalised, normalised IS NOT NULL AS valid, 'notif-' || normalised AS name FROM r
"""

_STATUS = f"""
r AS (SELECT *, {_normalised_sql('version')} AS normalised FROM model_registry),
f AS (SELECT model_key, normalised, min(seq) AS first_seq FROM r WHERE normalised IS NOT NULL GROUP BY ALL),
s AS (SELECT r.*, CASE WHEN r.normalised IS NULL THEN 'invalid'
                       WHEN r.seq = f.first_seq OR coalesce(r.overwrite, false) THEN 'accepted'
                       ELSE 'duplicate' END AS status
      FROM r LEFT JOIN f ON f.model_key = r.model_key AND f.normalised = r.normalised)
"""

_LATEST = f"""{_STATUS},
latest AS (SELECT model_key, normalised AS version, seq, name, model_path, metadata_path, trained_at, dataset_rows
           FROM (SELECT *, row_number() OVER (PARTITION BY model_key, normalised ORDER BY seq DESC) AS rn
                 FROM s WHERE status = 'accepted') WHERE rn = 1)
"""

REGISTRATION_STATUS_SQL = f"WITH {_STATUS} SELECT seq, model_key, normalised, status FROM s"

CURRENT_ENTRIES_SQL = f"WITH {_LATEST} SELECT * FROM latest"

LISTED_MODELS_SQL = f"""
WITH {_LATEST}
SELECT model_key, version, trained_at,
       CAST(row_number() OVER (PARTITION BY model_key ORDER BY coalesce(trained_at, '') DESC, version DESC)
            AS INTEGER) AS position
FROM latest
"""

LAST_REGISTERED_SQL = f"""
WITH {_STATUS}
SELECT model_key, normalised AS version, seq, model_path
FROM (SELECT *, row_number() OVER (PARTITION BY model_key ORDER BY seq DESC) AS rn FROM s WHERE status = 'accepted')
WHERE rn = 1
"""

ENTRIES_WITH_EVALUATION_SQL = f"""
WITH {_LATEST},
e AS (SELECT model_key, {_normalised_sql('version')} AS version, report_path, evaluated_at, eval_id FROM evaluations),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_key, version
                                                       ORDER BY evaluated_at DESC, eval_id DESC) AS rn
                          FROM e WHERE version IS NOT NULL) WHERE rn = 1)
SELECT l.model_key, l.version, l.seq, n.report_path AS evaluation_path, n.evaluated_at
FROM latest l LEFT JOIN newest n ON n.model_key = l.model_key AND n.version = l.version
"""
