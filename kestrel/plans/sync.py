"""Keeping a warehouse copy in step with a source table through its change log.

Tables: the source ``positions``, its warehouse copy ``position_copy``, the
change log ``position_log`` (``id`` increasing, ``table_id`` = changed key,
``opertation_type`` 0 delete, 1 insert, 2 update) and the run history
``sync_state``. The current mark is ``max_id`` of the latest completed,
not cancelled run.

A sync run applies every pending log row (``id`` > mark) in one set-based
merge: the last operation per key wins; a delete removes the key, anything
else replaces it with the current source row. Applying the same changes
again gives the same copy, so a rerun after a stop is safe. The new copy is
written as a fresh snapshot before the state row that points to it.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.session import get_session, new_work_dir, path_exists, read_table

KEY = "id"
CONTROL_CHARS = "\n\r\u0001"


def current_mark(state: DataFrame) -> int | None:
    """``max_id`` of the latest completed, not cancelled run; None before the first run.

    The state table holds one row per run, so reading one value is cheap.
    """
    row = (state.where((F.col("is_exe") == 1) & (F.col("signal") == 0))
           .orderBy(F.col("record_time").desc(), F.col("id").desc()).select("max_id").first())
    return None if row is None else int(row[0] or 0)


def pending_changes(log: DataFrame, mark: int) -> DataFrame:
    """Log rows past the mark; the literal bound reaches the Parquet or JDBC scan."""
    return log.where(F.col("id") > F.lit(mark))


def last_operations(pending: DataFrame) -> DataFrame:
    """Per changed key, the operation of its highest log id (null operations ignored)."""
    return (pending.where(F.col("opertation_type").isNotNull())
            .groupBy("table_id")
            .agg(F.max_by("opertation_type", "id").alias("op")))


def apply_changes(target: DataFrame, source: DataFrame, pending: DataFrame) -> DataFrame:
    """The copy after applying ``pending``: untouched rows plus current source rows.

    Operation 0 deletes the key; any other operation deletes it and inserts
    the source row with that key, if the source still has one.
    """
    ops = last_operations(pending)
    kept = target.join(ops.select(F.col("table_id").alias(KEY)), KEY, "left_anti")
    upserted = source.join(ops.where(F.col("op") != 0).select(F.col("table_id").alias(KEY)),
                           KEY, "left_semi")
    return kept.unionByName(upserted)


def sync_table(source: DataFrame, log: DataFrame, target: DataFrame,
               state: DataFrame) -> tuple[DataFrame, int | None, int | None]:
    """New copy, old mark and new mark for one sync run.

    Without a completed run the source is copied in full. The new mark is
    the highest log id when anything is pending, else the old mark.
    """
    mark = current_mark(state)
    top = log.agg(F.max("id")).first()[0]
    if mark is None:
        return source, None, top or 0
    if top is None or top <= mark:
        return target, mark, mark
    return apply_changes(target, source, pending_changes(log, mark)), mark, top


def run_sync(spark: SparkSession, source_path: str, log_path: str, copy_path: str,
             state_path: str, snapshots: str) -> str:
    """Run one sync and record it; returns the location of the copy now current.

    The current copy is the snapshot of the current mark, or ``copy_path``
    before the first snapshot. The new copy is written to
    ``snapshots/mark=<new mark>`` first; only then is a completed state row
    appended. A run stopped in between leaves the old state, and the rerun
    rewrites the same snapshot from the same inputs. The same command can be
    given again and again.
    """
    source, log = spark.read.parquet(source_path), spark.read.parquet(log_path)
    state = spark.read.parquet(state_path)
    current = os.path.join(snapshots, f"mark={current_mark(state)}")
    if not path_exists(spark, os.path.join(current, "_SUCCESS")):
        current = copy_path
    copy, old, new = sync_table(source, log, spark.read.parquet(current), state)
    if new == old and old is not None:
        return current
    out = os.path.join(snapshots, f"mark={new}")
    copy.write.mode("overwrite").parquet(out)
    next_id = (state.agg(F.max("id")).first()[0] or 0) + 1
    row = spark.createDataFrame(
        [(next_id, new, 1, 0)], "id int, max_id long, is_exe int, signal int"
    ).withColumn("record_time", F.localtimestamp())
    row.select(*state.columns).write.mode("append").parquet(state_path)
    return out


def clean_text_columns(df: DataFrame, chars: str = CONTROL_CHARS) -> DataFrame:
    """Remove newlines, carriage returns and \\u0001 from every string column."""
    return df.select(*[F.translate(F.col(c), chars, "").alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def import_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                  text_export: str | None = None) -> DataFrame:
    """Copy each named table into ``warehouse/<name>`` with text-safe strings.

    Each warehouse table is overwritten, and a status row per table is appended
    to ``warehouse/import_status``. With ``text_export`` a tab-separated
    copy with nulls written as ``\\N`` is written as well. Returns one status
    row per table with its row count.
    """
    status = []
    for name, df in tables.items():
        clean = clean_text_columns(df)
        clean.write.mode("overwrite").parquet(os.path.join(warehouse, name))
        if text_export:
            (clean.write.mode("overwrite").option("sep", "\t").option("nullValue", "\\N")
             .csv(os.path.join(text_export, name)))
        rows = spark.read.parquet(os.path.join(warehouse, name)).count()
        status.append((name, rows, "ok"))
    done = spark.createDataFrame(status, "table string, rows long, status string")
    done.withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(
        os.path.join(warehouse, "import_status"))
    return done


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys only in ``new`` ('added') or only in ``old`` ('removed')."""
    o, n = old.select(key).distinct(), new.select(key).distinct()
    added = n.join(o, key, "left_anti").withColumn("change", F.lit("added"))
    removed = o.join(n, key, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def sync_drift(source: DataFrame, target: DataFrame, log: DataFrame, state: DataFrame) -> DataFrame:
    """Where the copy differs from its source, value by value, and whether the next sync repairs it.

    One row per differing key: ``finding`` is 'missing' (in the copy), 'extra' or
    'stale', ``changed`` names the differing columns of a stale row. Nulls are equal
    to each other only. A sync takes every key with a pending operation from the
    source, but for a deletion, which repairs only what the source has no longer.
    """
    mark = current_mark(state)
    columns = [c for c in source.columns if c != KEY]
    one, two = (rows.select(KEY, F.struct(*columns).alias(name)) for rows, name in ((source, "s"), (target, "t")))
    both = one.join(two, KEY, "full_outer")
    finding = F.when(F.col("t").isNull(), "missing").when(F.col("s").isNull(), "extra").otherwise("stale")
    differs = F.array_compact(F.array(*(F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in columns)))
    found = both.select(KEY, finding.alias("finding"), F.when(finding == "stale", differs).otherwise(F.array().cast("array<string>")).alias("changed"))
    found = found.where((F.col("finding") != "stale") | (F.size("changed") > 0))
    if mark is None:
        return found.withColumn("repaired", F.lit(True))
    pending = last_operations(pending_changes(log, mark)).withColumnRenamed("table_id", KEY)
    repaired = (F.col("op") != 0) | (F.col("finding") == "extra")
    return found.join(pending, KEY, "left").select(KEY, "finding", "changed", F.coalesce(F.col("op").isNotNull() & repaired, F.lit(False)).alias("repaired"))


# ---------------------------------------------------------------- table jobs

def _t(spark, root, name):
    return read_table(spark, root, name)


def pending_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows past the current mark."""
    mark = current_mark(_t(spark, root, "sync_state"))
    log = _t(spark, root, "position_log")
    return log if mark is None else pending_changes(log, mark)


def apply_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy after applying the pending changes."""
    mark = current_mark(_t(spark, root, "sync_state"))
    log = _t(spark, root, "position_log")
    pending = log if mark is None else pending_changes(log, mark)
    return apply_changes(_t(spark, root, "position_copy"), _t(spark, root, "positions"), pending)


def sync_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy a sync run would write with the given state."""
    copy, _, _ = sync_table(_t(spark, root, "positions"), _t(spark, root, "position_log"),
                            _t(spark, root, "position_copy"), _t(spark, root, "sync_state"))
    return copy


def sync_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Differences between ``positions`` and its copy."""
    return sync_drift(*(_t(spark, root, name) for name in ("positions", "position_copy", "position_log", "sync_state")))


def import_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """``positions`` with text-safe string columns, imported into a warehouse folder."""
    warehouse = new_work_dir(spark, "warehouse")
    import_tables(spark, {"positions": _t(spark, root, "positions")}, warehouse,
                  text_export=new_work_dir(spark, "text-export"))
    return spark.read.parquet(os.path.join(warehouse, "positions"))


def snapshot_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys added to and removed from the source since the copy was taken."""
    return snapshot_diff(_t(spark, root, "position_copy"), _t(spark, root, "positions"), KEY)


def upsert_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy with every source row put into it, written as a new snapshot."""
    snapshot = os.path.join(new_work_dir(spark, "upsert"), "positions")
    keyed.upsert(_t(spark, root, "position_copy"), _t(spark, root, "positions"), KEY, "inserttime").write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def delete_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy without the keys the log deletes."""
    keys = _t(spark, root, "position_log").where(F.col("opertation_type") == 0)
    return keyed.delete_rows(_t(spark, root, "position_copy"), keys, KEY, "table_id")


def get_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Source rows (id, tag2) of the keys the log updates."""
    keys = _t(spark, root, "position_log").where(F.col("opertation_type") == 2)
    return keyed.get_rows(_t(spark, root, "positions"), keys, KEY, ["tag2"], "table_id")


def has_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the source still holds each key of the log."""
    return keyed.has_rows(_t(spark, root, "positions"), _t(spark, root, "position_log"), KEY,
                          "table_id")


def main(argv: list[str] | None = None) -> None:
    """Sync jobs: ``sync`` runs one incremental sync; ``import`` copies tables into a warehouse."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["sync", "import"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--log")
    parser.add_argument("--copy")
    parser.add_argument("--state")
    parser.add_argument("--output", required=True, help="snapshot folder or warehouse")
    parser.add_argument("--text-export")
    args = parser.parse_args(argv)
    spark = get_session("sync")
    if args.job == "sync":
        print(run_sync(spark, args.source, args.log, args.copy, args.state, args.output))
    else:
        name = os.path.basename(args.source.rstrip("/")).removesuffix(".parquet")
        import_tables(spark, {name: spark.read.parquet(args.source)}, args.output,
                      args.text_export).show()


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL

_MARK = """(SELECT max_id FROM sync_state WHERE is_exe = 1 AND signal = 0
          ORDER BY record_time DESC, id DESC LIMIT 1)"""

PENDING_CHANGES_SQL = f"SELECT * FROM position_log WHERE id > {_MARK}"

APPLY_CHANGES_SQL = f"""
WITH p AS (SELECT * FROM position_log WHERE id > {_MARK} AND opertation_type IS NOT NULL),
last AS (SELECT table_id, arg_max(opertation_type, id) AS op FROM p GROUP BY table_id)
SELECT * FROM position_copy WHERE id NOT IN (SELECT table_id FROM last)
UNION ALL
SELECT * FROM positions WHERE id IN (SELECT table_id FROM last WHERE op <> 0)"""

SYNC_TABLE_SQL = APPLY_CHANGES_SQL

IMPORT_TABLES_SQL = """
SELECT id, personid, logtime, xlocation, ylocation, inserttime,
       replace(replace(replace(tag2, chr(10), ''), chr(13), ''), chr(1), '') AS tag2
FROM positions"""

SNAPSHOT_DIFF_SQL = """
SELECT id, 'added' AS change FROM (SELECT id FROM positions EXCEPT SELECT id FROM position_copy)
UNION ALL
SELECT id, 'removed' FROM (SELECT id FROM position_copy EXCEPT SELECT id FROM positions)"""

UPSERT_ROWS_SQL = """
SELECT coalesce(u.id, t.id) AS id, coalesce(u.personid, t.personid) AS personid,
       coalesce(u.logtime, t.logtime) AS logtime, coalesce(u.xlocation, t.xlocation) AS xlocation,
       coalesce(u.ylocation, t.ylocation) AS ylocation, coalesce(u.inserttime, t.inserttime) AS inserttime,
       coalesce(u.tag2, t.tag2) AS tag2
FROM position_copy t FULL OUTER JOIN positions u ON t.id = u.id"""

DELETE_ROWS_SQL = """
SELECT * FROM position_copy WHERE id NOT IN
  (SELECT table_id FROM position_log WHERE opertation_type = 0 AND table_id IS NOT NULL)"""

GET_ROWS_SQL = """
SELECT id, tag2 FROM positions WHERE id IN (SELECT table_id FROM position_log WHERE opertation_type = 2)"""

HAS_ROWS_SQL = """
SELECT k.table_id, p.id IS NOT NULL AS present
FROM (SELECT DISTINCT table_id FROM position_log) k LEFT JOIN positions p ON p.id = k.table_id"""

_COMPARED = ["personid", "logtime", "xlocation", "ylocation", "inserttime", "tag2"]

SYNC_DRIFT_SQL = f"""
WITH n AS ({SYNC_TABLE_SQL}),
c AS (SELECT coalesce(s.id, t.id) AS id,
             CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'stale' END AS finding,
             list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed,
             CASE WHEN s.id IS NULL THEN n.id IS NULL
                  ELSE n.id IS NOT NULL AND {" AND ".join(f"s.{c} IS NOT DISTINCT FROM n.{c}" for c in _COMPARED)} END AS repaired
      FROM positions s FULL OUTER JOIN position_copy t ON s.id = t.id LEFT JOIN n ON n.id = coalesce(s.id, t.id))
SELECT id, finding, CASE WHEN finding = 'stale' THEN changed ELSE [] END AS changed, repaired
FROM c WHERE finding <> 'stale' OR len(changed) > 0"""
