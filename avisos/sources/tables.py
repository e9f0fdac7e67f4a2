"""Fixed schemas of the notification tables and their readers.

Tables are Parquet files or folders ``<root>/<name>.parquet``. Reading with
the declared schema keeps column types stable whatever wrote the files, and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.DoubleType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per record as landed from feed pages.
    "feed_records": _schema(("batch_id", L), ("feed", S), ("page", I), ("pos", I), ("id", S),
                            ("app_name", S), ("text", S), ("is_financial_transaction", B),
                            ("fetched_at", TS)),
    # Raw feed pages as landed.
    "feed_pages": _schema(("page_file_id", L), ("feed", S), ("request_url", S), ("page", I),
                          ("fetched_at", TS), ("http_status", I), ("body", S)),
    # Notification sets stored by earlier runs.
    "stored_notifications": _schema(("dataset", S), ("split", S), ("id", S), ("app_name", S),
                                    ("text", S), ("is_financial_transaction", S),
                                    ("written_at", TS)),
    # Probabilities a model version gave to stored holdout rows.
    "holdout_scores": _schema(("version", S), ("id", L), ("label", I), ("probability", D),
                              ("scored_at", TS)),
    # Probabilities model versions gave to landed notifications in daily use.
    "prediction_log": _schema(("prediction_id", L), ("version", S), ("id", L), ("probability", D), ("scored_at", TS)),
    # Sync state history per dataset.
    "sync_state": _schema(("dataset", S), ("batch_id", L), ("highest_synced_id", L),
                          ("terminal_page_last_id", L), ("last_page_synced", I),
                          ("holdout_remainder", D), ("updated_at", TS)),
    # Append-only model run log.
    "model_registry": _schema(("seq", L), ("model_key", S), ("version", S), ("name", S),
                              ("model_path", S), ("metadata_path", S), ("trained_at", S),
                              ("dataset_rows", L), ("overwrite", B)),
    # Evaluation reports written for model versions.
    "evaluations": _schema(("eval_id", L), ("model_key", S), ("version", S),
                           ("report_path", S), ("evaluated_at", TS)),
    # Linear model weights per version.
    "model_coefficients": _schema(("version", S), ("block", S), ("term", S), ("weight", D)),
    # User-supplied weighted keyword dictionaries.
    "keyword_weights": _schema(("dictionary", S), ("keyword", S), ("weight", I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table. With the limit Spark knows that it is, and drops it from plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return no_rows(spark, SCHEMAS[name])
