"""Streaming jobs over table folders, run to completion.

Each ``*_job`` streams one table of a folder, stored as one file or as many
(the files already there count as arriving), and returns what the sink holds.
With a lasting ``work`` folder, which keeps the sink and the checkpoint, a
later call takes up where the last one ended: it reads only files that have
come since, and neither loses nor repeats a row. Without one, each call starts
anew in a fresh folder of the shared checkpoint area.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import union_inputs
from kestrel.session import new_work_dir, table_path
from kestrel.streaming import jobs as S
from kestrel.streaming.tables import MergedTable, run_merges


def stream_table(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """Stream one table of a folder, stored as one file or as many."""
    path = table_path(root, name)
    # A stream takes a plain path for a folder; as a pattern it may be a single file, too.
    return S.stream_files(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema, **kw)


def stream_ingest(spark: SparkSession, source: DataFrame, work: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Append a stream to ``work/out`` with its checkpoint in ``work/checkpoint``; returns the sink."""
    S.run_append(source, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
                 partition_by=partition_by).awaitTermination()
    return spark.read.parquet(os.path.join(work, "out"))


def stream_ingest_files_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Viewing log files ingested as a stream into a sink table."""
    return stream_ingest(spark, stream_table(spark, root, "tv_logs"), work or new_work_dir(spark, "ingest"))


def stream_merge(spark: SparkSession, source: DataFrame, merge: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """Merge a stream into the table ``work/table``, batch by batch; returns the table."""
    table = MergedTable(spark, os.path.join(work, "table"), source.schema, merge)
    run_merges(source, table, os.path.join(work, "checkpoint")).awaitTermination()
    return table.rows()


def stream_word_count_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Cumulative token counts of the document stream, updated after each batch."""
    words = S.words(stream_table(spark, root, "documents"))
    return stream_merge(spark, words, S.sum_words, work or new_work_dir(spark, "word-count"))


def stream_batch_word_count_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Token counts of each micro-batch alone, one output folder per batch."""
    work = work or new_work_dir(spark, "batch-word-count")
    out = os.path.join(work, "out")
    docs = stream_table(spark, root, "documents").select("text")

    def write(batch: DataFrame, batch_id: int) -> None:
        S.batch_word_counts(batch, batch_id).write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}"))
    query = (docs.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
             .foreachBatch(write).trigger(processingTime="5 seconds").start())
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(out).select("batch_id", "word", "count")


def stream_running_sum_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One global running total and row count of the event values."""
    work = work or new_work_dir(spark, "running-sum")
    out = os.path.join(work, "snapshot")
    events = stream_table(spark, root, "events")
    S.run_snapshot(S.running_sum(events), out, os.path.join(work, "checkpoint")).awaitTermination()
    return S.latest_snapshot(spark, out)


def stream_latest_by_key_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Newest event per user (by time, id, value), sorted by user."""
    events = stream_table(spark, root, "events").select("user_id", "ts", "event_id", "value", "event_type")
    latest = stream_merge(spark, events, lambda rows: S.latest_by_key(rows, "user_id"), work or new_work_dir(spark, "latest"))
    return latest.select("user_id", "ts", "event_type", "value").orderBy("user_id")


def stream_union_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Viewing and access log lines fed into one consumer."""
    tv = stream_table(spark, root, "tv_logs").select(F.lit("tv").alias("source"), "file_name", "line")
    acc = stream_table(spark, root, "access_logs").select(F.lit("access").alias("source"), "file_name", "line")
    return stream_ingest(spark, union_inputs(tv, acc), work or new_work_dir(spark, "union"))


def stream_route_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Events routed by ``event_id % 2``, each route written to its own folder."""
    events = stream_table(spark, root, "events").select("event_id", (F.col("event_id") % 2).alias("route"))
    out = stream_ingest(spark, events, work or new_work_dir(spark, "route"), partition_by=["route"])
    return out.select("event_id", F.col("route").cast("long"))


def stream_periodic_report_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Snapshot of rows and value total per event type, replaced on every trigger."""
    work = work or new_work_dir(spark, "report")
    out = os.path.join(work, "snapshot")
    query = S.run_snapshot(S.type_report(stream_table(spark, root, "events")), out,
                           os.path.join(work, "checkpoint"), every="5 seconds")
    query.processAllAvailable()
    query.stop()
    return S.latest_snapshot(spark, out)


def stream_reliable_sink_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every access line confirmed into the clean table or reported in the dead-letter table."""
    work = work or new_work_dir(spark, "reliable")
    sinks = {"clean": os.path.join(work, "clean"), "dead_letter": os.path.join(work, "dead_letter")}
    lines = S.access_status(stream_table(spark, root, "access_logs"))
    S.run_per_batch(lines, sinks, os.path.join(work, "checkpoint"), S.split_by_status).awaitTermination()
    parts = [spark.read.schema("file_name string, line string, status string, batch int").parquet(p)
             for p in sinks.values()]
    return parts[0].unionByName(parts[1]).select("file_name", "line", "status")


def stream_fan_out_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every incident delivered to both sinks 'a' and 'b'."""
    work = work or new_work_dir(spark, "fan-out")
    sinks = {"a": os.path.join(work, "a"), "b": os.path.join(work, "b")}
    incidents = stream_table(spark, root, "incidents").select("incident_id")
    S.run_per_batch(incidents, sinks, os.path.join(work, "checkpoint"),
                    lambda b: {"a": b, "b": b}).awaitTermination()
    return (spark.read.parquet(sinks["a"]).select(F.lit("a").alias("sink"), "incident_id")
            .unionByName(spark.read.parquet(sinks["b"]).select(F.lit("b").alias("sink"), "incident_id")))


def stream_map_values(spark: SparkSession, messages: DataFrame, work: str | None = None) -> DataFrame:
    """Squared integer values of a message stream, appended to a sink; returns the sink."""
    return stream_ingest(spark, S.map_values(messages), work or new_work_dir(spark, "map-values"))


# ---------------------------------------------------------------- reference SQL
# What each stream holds once every file has been processed.

STREAM_INGEST_FILES_SQL = "SELECT log_id, file_name, line FROM tv_logs"

STREAM_WORD_COUNT_SQL = r"""
SELECT token AS word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) AS token FROM documents) GROUP BY token"""

STREAM_RUNNING_SUM_SQL = "SELECT sum(value) AS total, count(*) AS rows FROM events"

STREAM_LATEST_BY_KEY_SQL = """
SELECT user_id, ts, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
                                value DESC NULLS LAST, event_type DESC NULLS LAST) AS rn FROM events) WHERE rn = 1"""

STREAM_UNION_SQL = """
SELECT 'tv' AS source, file_name, line FROM tv_logs UNION ALL SELECT 'access', file_name, line FROM access_logs"""

STREAM_ROUTE_SQL = "SELECT event_id, event_id % 2 AS route FROM events"

STREAM_PERIODIC_REPORT_SQL = "SELECT event_type, count(*) AS events, sum(value) AS total FROM events GROUP BY event_type"

STREAM_RELIABLE_SINK_SQL = r"""
WITH f AS (SELECT file_name, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM access_logs)
SELECT file_name, line, CASE WHEN len(f) = 11 AND regexp_full_match(f[1], '-?[0-9]+')
                             AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'ok' ELSE 'failed' END AS status FROM f"""

STREAM_FAN_OUT_SQL = "SELECT 'a' AS sink, incident_id FROM incidents UNION ALL SELECT 'b', incident_id FROM incidents"
