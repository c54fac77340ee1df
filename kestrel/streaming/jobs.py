"""Structured Streaming jobs: file ingest, running aggregates, routing and reliable sinks.

Every job reads a stream of files, keeps its progress in a checkpoint
folder and writes to sinks that tolerate a replayed micro-batch:

* append sinks (Parquet file sink) are exactly-once by Spark's own commit log;
* ``foreachBatch`` sinks write each batch to a folder named by its batch id
  with overwrite, so a batch that runs again after a failure replaces its
  own output instead of adding to it;
* aggregate snapshots are written to a folder per batch (complete mode), and
  readers take the newest finished one; tables with many keys are kept up to
  date by merging (``kestrel.streaming.tables``).

Progress is committed by Spark only after the batch function returns, so a
row is reported either in its sink or, after a restart, processed again.
Streaming state grows with the number of keys; sessions built with
``kestrel.session.get_session`` keep it in the RocksDB state store, off the
JVM heap. The provider of a checkpoint is fixed by its first run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kestrel.functions.text import whitespace_tokens
from kestrel.plans.access import valid_access_line


def stream_files(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet",
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``folder`` as they appear, starting with those already there."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def start(writer: DataStreamWriter, every: str | None, out: str | None = None) -> StreamingQuery:
    """Start a query that runs every so often, or once over all that has come."""
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start(out)


def run_append(stream: DataFrame, out: str, checkpoint: str, every: str | None = None,
               partition_by: list[str] | None = None) -> StreamingQuery:
    """Append the stream to a Parquet folder, exactly once across restarts."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return start(w, every, out)


def run_snapshot(stream: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Write the whole aggregate to ``out/batch=n`` after every batch (complete mode).

    ``latest_snapshot`` reads the newest finished one, so readers find a whole
    snapshot at any time. The one before it is kept for readers under way;
    older ones, which this run of the query wrote, are removed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(out, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            old, fs = hadoop_path(batch.sparkSession, written.pop(0))
            fs.delete(old, True)
    w = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(w, every)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest finished snapshot written by ``run_snapshot``."""
    folder, fs = hadoop_path(spark, out)
    jvm = spark.sparkContext._jvm
    done = [int(f.getPath().getName().removeprefix("batch=")) for f in fs.listStatus(folder)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    return spark.read.parquet(os.path.join(out, f"batch={max(done)}"))


def run_per_batch(stream: DataFrame, sinks: dict[str, str], checkpoint: str, split,
                  every: str | None = None) -> StreamingQuery:
    """Write every batch to several sinks, each under ``<sink>/batch=<id>``.

    ``split(batch)`` returns one DataFrame per sink name. The batch is cached
    once and released after all sinks are written; Spark commits the batch's
    progress only after that.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, df in split(batch).items():
                df.write.mode("overwrite").parquet(os.path.join(sinks[name], f"batch={batch_id}"))
        finally:
            batch.unpersist()
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(w, every)


# ---------------------------------------------------------------- transformations

def map_values(messages: DataFrame) -> DataFrame:
    """Key and the squared integer value of each message; not an integer, or too large a square, gives null."""
    v = F.col("value").try_cast("long")
    return messages.select("key", F.try_multiply(v, v).alias("squared"))


def words(lines: DataFrame, col: str = "text") -> DataFrame:
    """One row per whitespace token, with a count of one."""
    return lines.select(F.explode(whitespace_tokens(F.col(col))).alias("word"), F.lit(1).cast("long").alias("count"))


def sum_words(rows: DataFrame) -> DataFrame:
    """Counts per word; counts can be summed again."""
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def running_sum(numbers: DataFrame, value: str = "value") -> DataFrame:
    """One global running total and row count."""
    return numbers.agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("rows"))


def latest_by_key(rows: DataFrame, key: str) -> DataFrame:
    """The greatest row per key by the order of the other columns, nulls lowest."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max(F.struct(*others)).alias("latest")).select(key, "latest.*")


def type_report(events: DataFrame) -> DataFrame:
    """Rows and value total per event type, the running aggregate of the periodic report."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                           F.sum("value").alias("total"))


def access_status(lines: DataFrame) -> DataFrame:
    """Each access line with status 'ok' (eleven fields, integer time) or 'failed'."""
    return lines.withColumn("status", F.when(valid_access_line(F.col("line")), "ok").otherwise("failed"))


def split_by_status(batch: DataFrame) -> dict[str, DataFrame]:
    """Clean and dead-letter parts of a batch of checked access lines."""
    return {"clean": batch.where(F.col("status") == "ok"),
            "dead_letter": batch.where(F.col("status") == "failed")}


def batch_word_counts(batch: DataFrame, batch_id: int, col: str = "text") -> DataFrame:
    """Token counts of one micro-batch alone, tagged with its batch id."""
    return (batch.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("batch_id", F.lit(batch_id)))
