"""Calendar jobs: parsing, rendering, week keys, day bounds, shifts and gaps.

Each job adds columns to a whole table with the expressions of
``kestrel.functions.dates``; nothing is computed row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import dates as D
from kestrel.session import read_table

# Device clock patterns accepted by the track parser, in the order tried.
TRACK_TIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd"]


def _t(spark, root, name):
    return read_table(spark, root, name)


def parse_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Device clock text of every track row parsed strictly, null when no pattern fits."""
    tracks = _t(spark, root, "patrol_tracks")
    return tracks.select("id", "track_time",
                         D.parse_times(F.col("track_time"), TRACK_TIME_PATTERNS).alias("parsed"))


def format_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Event times in the full, compact, dotted and millisecond patterns."""
    ts = F.col("ts")
    return _t(spark, root, "events").select(
        "event_id", D.format_times(ts, "yyyy-MM-dd HH:mm:ss").alias("full"),
        D.format_times(ts, "yyyyMMddHHmmss").alias("compact"),
        D.format_times(ts, "yyyy.MM.dd").alias("dotted"),
        D.format_times(ts, "yyyy-MM-dd HH:mm:ss.SSS").alias("millis"))


def week_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Monday-first week year, week and key of every order date."""
    year, week, key = D.week_parts(F.col("o_orderdate"))
    return _t(spark, root, "orders").select("o_orderkey", year.alias("week_year"),
                                            week.alias("week"), key.alias("key"))


def day_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of every event's day and the days in its month."""
    ts = F.col("ts")
    return _t(spark, root, "events").select(
        "event_id", D.day_start(ts).alias("day_start"), D.day_end(ts).alias("day_end"),
        D.day_end(ts, millis=True).alias("day_end_ms"), D.month_days(ts).alias("month_days"))


def shift_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Event times shifted by 3 seconds, minutes, hours, days and months."""
    ts = F.col("ts")
    return _t(spark, root, "events").select(
        "event_id", *[D.shift_times(ts, 3, u).alias(name) for u, name in
                      [("s", "plus_s"), ("min", "plus_min"), ("h", "plus_h"), ("d", "plus_d"),
                       ("mon", "plus_mon")]])


def time_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time from order to shipment of every line item with an order."""
    items = _t(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_shipdate")
    orders = _t(spark, root, "orders").select("o_orderkey", "o_orderdate")
    j = items.join(orders, items.l_orderkey == orders.o_orderkey)
    start, end = F.col("o_orderdate"), F.col("l_shipdate")
    secs = D.elapsed(start, end, "SECOND")
    return j.select("l_orderkey", "l_linenumber", secs.alias("secs"),
                    (secs / 86_400).cast("long").alias("days"),
                    D.minutes_up(start, end).alias("minutes"),
                    D.calendar_days(start, end).alias("calendar_days"))


def period_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each event falls on 2024-01-15 and after 2024-01-10 00:00 (no end bound)."""
    ts = F.col("ts")
    return _t(spark, root, "events").select(
        "event_id", D.same_day(ts, "2024-01-15").alias("same_day"),
        D.in_range(ts, "2024-01-10 00:00:00", None).alias("in_range"))


def next_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Start of the next day, week, month and year after each event."""
    nxt = D.next_periods(F.col("ts"), 1)
    return _t(spark, root, "events").select("event_id", *[c.alias(k) for k, c in nxt.items()])


# ---------------------------------------------------------------- reference SQL

PARSE_TIMES_SQL = r"""
SELECT id, track_time,
  coalesce(CASE WHEN regexp_full_match(track_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(track_time, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(track_time, '\d{4}/\d{2}/\d{2}')
                THEN try_strptime(track_time, '%Y/%m/%d') END) AS parsed
FROM patrol_tracks"""

FORMAT_TIMES_SQL = """
SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS full, strftime(ts, '%Y%m%d%H%M%S') AS compact,
       strftime(ts, '%Y.%m.%d') AS dotted, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS millis FROM events"""

WEEK_KEYS_SQL = """
WITH s AS (SELECT o_orderkey, CAST(o_orderdate AS DATE) + CAST(7 - isodow(o_orderdate) AS INTEGER) AS sun FROM orders)
SELECT o_orderkey, CAST(year(sun) AS INTEGER) AS week_year, CAST((dayofyear(sun) - 1) // 7 + 1 AS INTEGER) AS week,
       year(sun) || '_' || lpad(CAST((dayofyear(sun) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS key FROM s"""

DAY_BOUNDS_SQL = """
SELECT event_id, date_trunc('day', ts) AS day_start,
       date_trunc('day', ts) + INTERVAL 86399 SECOND AS day_end,
       date_trunc('day', ts) + INTERVAL 86399999 MILLISECOND AS day_end_ms,
       CAST(day(last_day(ts)) AS INTEGER) AS month_days FROM events"""

SHIFT_TIMES_SQL = """
SELECT event_id, ts + INTERVAL 3 SECOND AS plus_s, ts + INTERVAL 3 MINUTE AS plus_min, ts + INTERVAL 3 HOUR AS plus_h,
       ts + INTERVAL 3 DAY AS plus_d, ts + INTERVAL 3 MONTH AS plus_mon FROM events"""

TIME_GAPS_SQL = """
SELECT l_orderkey, l_linenumber,
       CAST(trunc((epoch_us(l_shipdate) - epoch_us(o_orderdate)) / 1000000) AS BIGINT) AS secs,
       CAST(trunc(trunc((epoch_us(l_shipdate) - epoch_us(o_orderdate)) / 1000000) / 86400) AS BIGINT) AS days,
       CAST(ceil(trunc((epoch_us(l_shipdate) - epoch_us(o_orderdate)) / 1000) / 60000.0) AS BIGINT) AS minutes,
       CAST(CASE WHEN o_orderdate IS NULL OR l_shipdate IS NULL THEN -1
            WHEN CAST(l_shipdate AS DATE) < CAST(o_orderdate AS DATE) THEN NULL
            ELSE date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) + 1 END AS INTEGER) AS calendar_days
FROM lineitem JOIN orders ON l_orderkey = o_orderkey"""

PERIOD_FLAGS_SQL = """
SELECT event_id, CAST(ts AS DATE) = DATE '2024-01-15' AS same_day, ts >= TIMESTAMP '2024-01-10 00:00:00' AS in_range
FROM events"""

NEXT_PERIODS_SQL = """
SELECT event_id, CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AS next_day,
       CAST(date_trunc('week', ts) + INTERVAL 7 DAY AS TIMESTAMP) AS next_week,
       CAST(date_trunc('month', ts) + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month,
       CAST(date_trunc('year', ts) + INTERVAL 1 YEAR AS TIMESTAMP) AS next_year FROM events"""
