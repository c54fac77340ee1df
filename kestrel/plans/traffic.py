"""Mobile web traffic: hourly figures and subscriber states kept up to date, and a cube for reports.

The first two read log files as they arrive and merge what each batch adds into
a stored table (``kestrel.streaming.tables``). Sums can be summed again, and the
newest value of each column is the greatest by time and line, so neither depends
on how lines are spread over files, batches and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.access import EPOCH, FIELDS, _PARSED, access_fields, parse_access_lines
from kestrel.plans.streams import stream_merge, stream_table
from kestrel.session import new_work_dir, read_table, spread

#: Columns of a subscriber's state.
STATE = ["apmac", "acmac", "host", "site_type", "status"]


def _since_epoch(unit: str, number: Column) -> Column:
    """The UTC time that many units after 1970, whatever the session time zone."""
    return F.timestamp_add(unit, number, F.expr(EPOCH))


def _bytes(counter: str) -> Column:
    return F.coalesce(counter, F.lit(0).cast("long"))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """One row per valid line: its own hour (number since 1970), host, and what it adds."""
    return parse_access_lines(lines).select(
        F.floor(F.col("ts_ms") / 3_600_000).alias("hour"), "host", F.lit(1).cast("long").alias("hits"),
        _bytes("up_bytes").alias("up_bytes"), _bytes("down_bytes").alias("down_bytes"))


def sum_traffic(rows: DataFrame) -> DataFrame:
    """Hits and bytes per hour and host; sums can be summed again."""
    return rows.groupBy("hour", "host").agg(*(F.sum(c).alias(c) for c in ("hits", "up_bytes", "down_bytes")))


def subscriber_updates(lines: DataFrame) -> DataFrame:
    """One row per valid line: for every column that it fills, its time and text."""
    update = F.struct("ts_ms", "line")
    return parse_access_lines(lines).select("msisdn", "ts_ms", *(F.when(F.col(c) != "", update).alias(c) for c in STATE))


def newest_updates(rows: DataFrame) -> DataFrame:
    """Per subscriber the greatest time, and per column the newest line that fills it."""
    return rows.groupBy("msisdn").agg(*(F.max(c).alias(c) for c in ("ts_ms", *STATE)))


def subscriber_state(newest: DataFrame) -> DataFrame:
    """Each subscriber's last time, and the last non-empty value of every column."""
    return newest.select("msisdn", F.col("ts_ms").alias("last_ms"), *(
        access_fields(F.col(c)["line"])[FIELDS.index(c)].alias(c) for c in STATE))


def traffic_cube(lines: DataFrame) -> DataFrame:
    """Hits, distinct subscribers and bytes for every combination of day, host and site type, subtotals included.

    A column that is left out is null. Lines are first summed per combination and
    subscriber; only these sums are repeated for the subtotals.
    """
    parts = ["day", "host", "site_type"]
    sums = parse_access_lines(lines).select(
        _since_epoch("DAY", F.floor(F.col("ts_ms") / 86_400_000)).cast("date").alias("day"), "host", "site_type", "msisdn",
        (_bytes("up_bytes") + _bytes("down_bytes")).alias("bytes")).groupBy(*parts, "msisdn").agg(
        F.count("*").alias("hits"), F.sum("bytes").alias("bytes"))
    combinations = F.array(*(F.struct(*(F.when(F.lit(bool(kept >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(parts)),
                                      F.lit(kept).alias("kept")) for kept in range(8)))
    each = sums.select(F.explode(combinations).alias("of"), "msisdn", "hits", "bytes").select("of.*", "msisdn", "hits", "bytes")
    per_subscriber = each.groupBy(*parts, "kept", "msisdn").agg(F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"))
    return per_subscriber.groupBy(*parts, "kept").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("subscribers"), F.sum("bytes").alias("bytes")).drop("kept")


# ---------------------------------------------------------------- table jobs

def stream_hourly_traffic_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly traffic per host, brought up to date after each batch; a later run with the same ``work`` goes on."""
    lines = hourly_traffic(stream_table(spark, root, "access_logs"))
    table = stream_merge(spark, lines, sum_traffic, work or new_work_dir(spark, "traffic"))
    return table.select(_since_epoch("HOUR", F.col("hour")).alias("hour"), "host", "hits", "up_bytes", "down_bytes")


def subscriber_state_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The keyed table of subscriber states; a later run with the same ``work`` merges only new files into it."""
    updates = subscriber_updates(stream_table(spark, root, "access_logs"))
    return subscriber_state(stream_merge(spark, updates, newest_updates, work or new_work_dir(spark, "subscribers")))


def traffic_cube_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The traffic cube, written as a table for reports."""
    out = out or new_work_dir(spark, "traffic-cube")
    traffic_cube(spread(read_table(spark, root, "access_logs"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL

STREAM_HOURLY_TRAFFIC_SQL = _PARSED + """
SELECT make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000) AS hour, host, count(*) AS hits,
       CAST(sum(coalesce(up_bytes, 0)) AS BIGINT) AS up_bytes, CAST(sum(coalesce(down_bytes, 0)) AS BIGINT) AS down_bytes
FROM p GROUP BY ALL"""

SUBSCRIBER_STATE_SQL = _PARSED + "SELECT msisdn, max(ts_ms) AS last_ms" + "".join(
    f", last({c} ORDER BY ts_ms, line) FILTER ({c} <> '') AS {c}" for c in STATE) + " FROM p GROUP BY msisdn"

TRAFFIC_CUBE_SQL = _PARSED + """
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, host, site_type, count(*) AS hits, count(DISTINCT msisdn) AS subscribers,
       CAST(sum(coalesce(up_bytes, 0) + coalesce(down_bytes, 0)) AS BIGINT) AS bytes
FROM p GROUP BY CUBE (day, host, site_type) HAVING count(*) > 0"""
