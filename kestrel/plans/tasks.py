"""Keyed task table jobs: scans, conditional updates and wide-column cells.

``user_tasks`` is keyed by ``row_key`` = ``user_yyyyMMddHHmmss`` and split by
``month``. Reads that name a month filter on that column, so a table written
with ``partitionBy('month')`` is pruned to one folder; key-range and prefix
scans are plain predicates Parquet can skip row groups with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.session import new_work_dir, read_table

KEY = "row_key"
CELL_COLUMNS = ["month", "systaskid", "taskname", "type", "state"]


def key_parts(df: DataFrame) -> DataFrame:
    """Add ``user`` (before the last '_'), ``key_time`` (14 digits after it) and ``day``."""
    after = F.substring_index(F.col(KEY), "_", -1)
    user = F.expr("substring(row_key, 1, length(row_key) - length(substring_index(row_key, '_', -1)) - 1)")
    return (df.withColumn("user", user)
            .withColumn("key_time", F.substring(after, 1, 14))
            .withColumn("day", F.substring(after, 1, 8)))


def scan_user_day(tasks: DataFrame, state: str = "1") -> DataFrame:
    """Completed tasks for every user and day, each read from its own month."""
    parts = key_parts(tasks)
    return (parts.where((F.col("state") == state)
                        & (F.col("month") == F.substring("key_time", 1, 6)))
            .select("user", "day", KEY, "systaskid", "taskname"))


def user_day_tasks(tasks: DataFrame, user: str, day: str, state: str = "1") -> DataFrame:
    """One user's tasks with ``state`` on one day (``yyyyMMdd``).

    The month filter prunes a table written with ``partitionBy('month')`` to
    one folder, and the key prefix ``user_day`` is a range Parquet can skip
    row groups with.
    """
    return tasks.where((F.col("month") == day[:6]) & F.col(KEY).startswith(f"{user}_{day}")
                       & (F.col("state") == state))


def write_by_month(tasks: DataFrame, path: str) -> None:
    """Store the task table split by month and sorted by key within each month."""
    (tasks.repartitionByRange("month", KEY).sortWithinPartitions("month", KEY)
     .write.mode("overwrite").partitionBy("month").parquet(path))


def split_time_keys(tasks: DataFrame) -> DataFrame:
    """Month, day, hour and minute texts of the key time; '' when missing."""
    has = F.instr(F.col(KEY), "_") > 0
    kt = F.when(has, F.substring(F.substring_index(F.col(KEY), "_", -1), 1, 12)).otherwise("")
    return tasks.select(KEY, *[F.substring(kt, pos, 2).alias(name) for name, pos in
                               [("month", 5), ("day", 7), ("hour", 9), ("minute", 11)]])


def _tasks(spark, root):
    return read_table(spark, root, "user_tasks")


def scan_user_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Completed tasks per user and day."""
    return scan_user_day(_tasks(spark, root))


def scan_prefix_job(spark: SparkSession, root: str) -> DataFrame:
    """First 100 task rows in key order whose key starts with 'u00'."""
    return keyed.scan_prefix(_tasks(spark, root), KEY, "u00", 100).select("pos", KEY, "state")


def scan_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Task rows with keys in ['u00000', 'u00001')."""
    return keyed.scan_range(_tasks(spark, root), KEY, "u00000", "u00001").select(KEY, "month", "state")


def scan_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Key, state and type of rows holding either."""
    return keyed.scan_columns(_tasks(spark, root), KEY, ["state", "type"])


def update_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Every task row, with state '1' where the type is exactly 'daily'."""
    t = _tasks(spark, root)
    return keyed.update_where(t, F.col("type") == "daily", {"state": "1"})


def delete_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Task rows except those with state '2'."""
    t = _tasks(spark, root)
    return keyed.delete_where(t, F.col("state") == "2")


def to_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide-column cells of every task row."""
    return keyed.to_cells(_tasks(spark, root), KEY, CELL_COLUMNS)


def export_family_job(spark: SparkSession, root: str) -> DataFrame:
    """One text line per key with the 'info' family's values in qualifier order, written as text."""
    lines = keyed.export_family(keyed.to_cells(_tasks(spark, root), KEY, CELL_COLUMNS), KEY, "info")
    lines.select("line").write.mode("overwrite").text(os.path.join(new_work_dir(spark, "export"), "info"))
    return lines


def split_time_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Time parts of every task key."""
    return split_time_keys(_tasks(spark, root))


def with_row_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Time-based and reversed-id store keys for every event."""
    ev = read_table(spark, root, "events")
    out = keyed.with_row_key(ev, "user_id", "ts", name="key_time")
    out = keyed.with_row_key(out, "user_id", reverse=True, name="key_reversed")
    return out.select("event_id", "key_time", "key_reversed")


# ---------------------------------------------------------------- reference SQL

SCAN_USER_DAY_SQL = """
WITH k AS (SELECT *, regexp_extract(row_key, '^(.*)_([^_]*)$', 1) AS user,
                  substr(regexp_extract(row_key, '_([^_]*)$', 1), 1, 14) AS kt FROM user_tasks
           WHERE row_key LIKE '%\\_%' ESCAPE '\\')
SELECT user, substr(kt, 1, 8) AS day, row_key, systaskid, taskname FROM k
WHERE state = '1' AND month = substr(kt, 1, 6)"""

SCAN_PREFIX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS pos, row_key, state
FROM (SELECT * FROM user_tasks WHERE starts_with(row_key, 'u00') ORDER BY row_key LIMIT 100)"""

SCAN_RANGE_SQL = "SELECT row_key, month, state FROM user_tasks WHERE row_key >= 'u00000' AND row_key < 'u00001'"

SCAN_COLUMNS_SQL = "SELECT row_key, state, type FROM user_tasks WHERE state IS NOT NULL OR type IS NOT NULL"

UPDATE_WHERE_SQL = """
SELECT row_key, month, systaskid, taskname, type,
       CASE WHEN type = 'daily' THEN '1' ELSE state END AS state, updated_at FROM user_tasks"""

DELETE_WHERE_SQL = "SELECT * FROM user_tasks WHERE state IS NULL OR state <> '2'"

_CELLS = """
WITH cells AS (
  SELECT row_key, 'info' AS family, q.qualifier, q.value, updated_at AS version FROM user_tasks,
  LATERAL (VALUES ('month', month), ('systaskid', systaskid), ('taskname', taskname),
                  ('type', type), ('state', state)) q(qualifier, value)
  WHERE q.value IS NOT NULL)
"""

TO_CELLS_SQL = _CELLS + "SELECT * FROM cells"

EXPORT_FAMILY_SQL = _CELLS + """
SELECT row_key, list(value ORDER BY qualifier) AS values,
       row_key || chr(9) || array_to_string(list(value ORDER BY qualifier), chr(9)) AS line
FROM cells WHERE family = 'info' GROUP BY row_key"""

SPLIT_TIME_KEYS_SQL = """
WITH k AS (SELECT row_key, CASE WHEN contains(row_key, '_')
                  THEN substr(regexp_extract(row_key, '_([^_]*)$', 1), 1, 12) ELSE '' END AS kt FROM user_tasks)
SELECT row_key, substr(kt, 5, 2) AS month, substr(kt, 7, 2) AS day, substr(kt, 9, 2) AS hour,
       substr(kt, 11, 2) AS minute FROM k"""

WITH_ROW_KEY_SQL = """
SELECT event_id, CAST(user_id AS VARCHAR) || '_' || strftime(ts, '%Y%m%d%H%M%S') AS key_time,
       reverse(CAST(user_id AS VARCHAR)) AS key_reversed FROM events"""
