"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def build_session(app_name: str = "avisos", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time zone (all stored times are UTC), adaptive execution with
    partition coalescing and skew-join splitting, Arrow for the few pandas UDFs,
    and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        # Only effective when this call starts the JVM (local mode runs the
        # executors inside the driver JVM).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables (stored sets, sync state, models, stream
    checkpoints) below it, so that lost executors never lose a result. On a
    cluster the setting must be present. A session whose driver and executors
    are one process on this machine gets a new temporary folder instead.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="avisos-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor can reach before running jobs that write tables")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/avisos/{job}/{uuid.uuid4().hex}"


def held(df: DataFrame) -> DataFrame:
    """``df``, a table of a few rows, computed once. Plans that use the result
    contain its rows, so they need no job to read it."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def stored(df: DataFrame, job: str, schema: StructType | None = None) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the shared one and read
    back: computed once, safe from lost executors, and of a size Spark knows.

    ``schema`` names the types to read back, if not those of ``df``.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)
