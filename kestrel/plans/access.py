"""Mobile web access logs: parsing, keyed import, page views and daily compaction.

A line has eleven tab-separated fields: epoch millis, msisdn, AP MAC, AC MAC,
host, site type, packets up and down, bytes up and down, HTTP status. Java's
split drops trailing empty fields, so trailing tabs are removed before the
field count is checked; a line is kept only with exactly eleven fields and
an integer timestamp.

Scale notes: every job is row-local parsing followed by one partially
aggregated group-by. The keyed import collapses the lines of one
subscriber and second with a ``max`` over (time, line), which Spark combines
map-side, so a subscriber holding a tenth of all lines does not become one
giant group.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import format_times
from kestrel.operators import aggregates, keyed
from kestrel.session import get_session, new_work_dir, read_table, spread
from kestrel.sources.files import compact_by_day

FIELDS = ["ts_ms", "msisdn", "apmac", "acmac", "host", "site_type",
          "up_packets", "down_packets", "up_bytes", "down_bytes", "status"]
COUNTERS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]
SPLIT_KEYS = ["10010", "10020", "10030", "10040", "10050", "10060", "10070", "10080", "10090", "101"]
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def access_fields(line: Column) -> Column:
    """Fields of a line after dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, "\t+$", ""), "\t", -1)


def valid_access_line(line: Column) -> Column:
    """Exactly eleven fields and an integer epoch-millis first field."""
    f = access_fields(line)
    return (F.size(f) == 11) & f[0].rlike("^-?[0-9]+$") & f[0].try_cast("long").isNotNull()


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of every valid line; counters that are not integers become null."""
    f = access_fields(F.col("line"))
    typed = [f[0].try_cast("long").alias("ts_ms")]
    for i, name in enumerate(FIELDS[1:], start=1):
        c = f[i]
        typed.append((c.try_cast("long") if name in COUNTERS else c).alias(name))
    return lines.where(valid_access_line(F.col("line"))).select("line", *typed)


def import_access_logs(lines: DataFrame) -> DataFrame:
    """Keyed rows ``msisdn_yyyyMMddHHmmss``: one per subscriber and second.

    Lines of the same key collapse to the one with the greatest timestamp,
    then the greatest line text; ``raw`` = key, a tab and that line.
    """
    parsed = parse_access_lines(lines).withColumn(
        "row_key", F.concat_ws("_", F.col("msisdn"), _key_time(F.col("ts_ms"))))
    best = parsed.groupBy("row_key").agg(F.max(F.struct("ts_ms", "line", *FIELDS[1:])).alias("b"))
    return best.select("row_key", *[F.col(f"b.{c}").alias(c) for c in FIELDS],
                       F.concat_ws("\t", F.col("row_key"), F.col("b.line")).alias("raw")) \
        .select("row_key", "msisdn", "ts_ms", *FIELDS[2:], "raw")


def _key_time(ms: Column) -> Column:
    """Epoch millis as UTC ``yyyyMMddHHmmss``, whatever the session time zone."""
    return format_times(F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH)), "yyyyMMddHHmmss")


def pv_uv(lines: DataFrame) -> DataFrame:
    """Per host: page views (kept lines) and unique visitors (distinct msisdn)."""
    return aggregates.pv_uv(parse_access_lines(lines), "host", "msisdn")


def compact_daily_files(lines: DataFrame, out: str) -> DataFrame:
    """Merge each day's lines (day from ``access_yyyyMMdd``) into one file ``out/yyyyMMdd``."""
    return compact_by_day(lines, F.regexp_extract("file_name", r"access_(\d{8})", 1), out)


# ---------------------------------------------------------------- table jobs

def _lines(spark, root):
    return spread(read_table(spark, root, "access_logs"))


def import_access_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed access rows from ``access_logs``."""
    return import_access_logs(_lines(spark, root))


def pv_uv_job(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique visitors per host."""
    return pv_uv(_lines(spark, root))


def bulk_load_sorted_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed access rows written range-split at the fixed split keys; key and bucket."""
    rows = import_access_logs(_lines(spark, root))
    out = new_work_dir(spark, "bulk-load")
    keyed.bulk_load(rows, "row_key", out, SPLIT_KEYS)
    return spark.read.parquet(out).select("row_key", F.col("bucket").cast("int"))


def compact_daily_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Access lines merged into one output per day, read back."""
    return compact_daily_files(_lines(spark, root), new_work_dir(spark, "compact"))


def main(argv: list[str] | None = None) -> None:
    """Access-log jobs: ``import`` writes the keyed table; ``compact`` merges daily files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["import", "compact"])
    parser.add_argument("--input", required=True, help="folder of hourly access_*.log files")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = get_session("access")
    lines = (spark.read.text(args.input)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
    if args.job == "import":
        import_access_logs(lines).write.mode("overwrite").parquet(args.output)
    else:
        compact_daily_files(lines, args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL

_PARSED = r"""
WITH f AS (SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM access_logs),
p AS (SELECT line, CAST(f[1] AS BIGINT) AS ts_ms, f[2] AS msisdn, f[3] AS apmac, f[4] AS acmac, f[5] AS host,
             f[6] AS site_type, TRY_CAST(f[7] AS BIGINT) AS up_packets, TRY_CAST(f[8] AS BIGINT) AS down_packets,
             TRY_CAST(f[9] AS BIGINT) AS up_bytes, TRY_CAST(f[10] AS BIGINT) AS down_bytes, f[11] AS status
      FROM f WHERE len(f) = 11 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
"""

IMPORT_ACCESS_LOGS_SQL = _PARSED + r""",
k AS (SELECT *, msisdn || '_' || strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H%M%S') AS row_key FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY ts_ms DESC, line DESC) AS rn FROM k)
SELECT row_key, msisdn, ts_ms, apmac, acmac, host, site_type, up_packets, down_packets, up_bytes, down_bytes,
       status, row_key || chr(9) || line AS raw FROM r WHERE rn = 1"""

PV_UV_SQL = _PARSED + "SELECT host, count(*) AS pv, count(DISTINCT msisdn) AS uv FROM p GROUP BY host"

BULK_LOAD_SORTED_SQL = "WITH i AS (" + IMPORT_ACCESS_LOGS_SQL + """)
SELECT row_key, CAST((row_key >= '10010')::INT + (row_key >= '10020')::INT + (row_key >= '10030')::INT
       + (row_key >= '10040')::INT + (row_key >= '10050')::INT + (row_key >= '10060')::INT
       + (row_key >= '10070')::INT + (row_key >= '10080')::INT + (row_key >= '10090')::INT
       + (row_key >= '101')::INT AS INTEGER) AS bucket FROM i"""

COMPACT_DAILY_FILES_SQL = "SELECT regexp_extract(file_name, 'access_([0-9]{8})', 1) AS day, line FROM access_logs"
