"""Landed tables as streams, and the two ways their micro-batches are written.

Landing tools drop Parquet files of feed rows into a folder; a stream reads
them with the table's declared schema (a file stream never infers one) and
remembers in its checkpoint which files it has consumed, so a restart
resumes after the last committed micro-batch.

* Row-wise jobs (each output row depends on one input row) go straight to the
  file sink, which records its committed files in its own log: exactly once
  without further work.
* Jobs that need joins, aggregates or state across the rows of a micro-batch
  run as ``foreachBatch`` bodies writing through an
  :class:`~avisos.streaming.sinks.EpochSink`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files below ``path`` (oldest first).

    A table kept as one file is streamed from its folder with a file-name
    filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_sink(rows: DataFrame, sink_path: str, checkpoint_path: str, *, available_now: bool = True,
                    interval: str = "1 minute", partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a row-wise stream to Parquet files at ``sink_path``."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, interval).start(sink_path)


def start_batches(rows: DataFrame, body: Callable[[DataFrame, int], None], checkpoint_path: str, *,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Run ``body(micro_batch, epoch)`` for every micro-batch of ``rows``."""
    writer = rows.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()
