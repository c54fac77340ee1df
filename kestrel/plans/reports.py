"""Relational reports over orders, line items, parts, events and incidents.

Each job is one of the library's relational operators applied to a table
folder; they double as worked examples of the operators' semantics (which
duplicates stay, how ties and nulls are ordered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import packing as C
from kestrel.operators import relational as R
from kestrel.session import new_work_dir, read_table
from kestrel.sources.files import select_matching, write_routed
from kestrel.sources import tables as T
from kestrel.sources.tables import run_sql


def _t(spark, root, name):
    return read_table(spark, root, name)


def equi_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (order, line item) pair with equal order keys."""
    j = R.equi_join(_t(spark, root, "orders"), _t(spark, root, "lineitem"), "o_orderkey", "l_orderkey")
    return j.select("o_orderkey", "o_custkey", "l_partkey", "l_linenumber", "l_quantity")


def _price_order():
    return [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()]


def top_per_group_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's highest-priced order (ties to the lower order key)."""
    top = R.top_per_group(_t(spark, root, "orders"), ["o_custkey"], _price_order(), 1)
    return top.select("o_custkey", "o_orderkey", "o_totalprice")


def number_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Finished orders numbered per customer with the status filter before and after numbering.

    One sort serves both numbers: what the filter leaves of it is still in order.
    """
    orders = R.sorted_once(_t(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice"),
                           [F.col("o_custkey").asc(), *_price_order()])
    every = R.with_position(orders, "rn_after")
    finished = R.with_position(every.where(F.col("o_orderstatus") == "F"), "rn_before")
    first = every.groupBy("o_custkey").agg(F.min("rn_after").alias("rn_after")).join(
        finished.groupBy("o_custkey").agg(F.min("rn_before").alias("rn_before")).withColumnRenamed("o_custkey", "key"),
        F.col("o_custkey").eqNullSafe(F.col("key")))
    return R.count_from_first(finished, first, ["o_custkey"], ["rn_before", "rn_after"]).select(
        "o_orderkey", "o_custkey", "rn_before", "rn_after")


def group_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's whole order rows, sorted by order key."""
    return R.group_rows(_t(spark, root, "orders"), "o_custkey", "o_orderkey") \
        .withColumnRenamed("rows", "orders")


def total_sort_job(spark: SparkSession, root: str) -> DataFrame:
    """All orders by date, then price descending, then key, with their global position."""
    orders = _t(spark, root, "orders").select("o_orderkey", "o_orderdate", "o_totalprice")
    order = [F.col("o_orderdate").asc(), F.col("o_totalprice").desc(), F.col("o_orderkey").asc()]
    return R.with_global_position(orders, order).select("pos", "o_orderkey", "o_orderdate",
                                                        "o_totalprice")


def secondary_sort_job(spark: SparkSession, root: str) -> DataFrame:
    """Line items numbered within their order by quantity then line number (null as 0).

    The numbering comes from one global range-partitioned sort, so an order
    with a huge number of items is still spread over many tasks.
    """
    items = _t(spark, root, "lineitem").select("l_orderkey", "l_quantity", "l_linenumber")
    order = [F.coalesce("l_quantity", F.lit(0.0)), F.coalesce("l_linenumber", F.lit(0))]
    return R.number_within(items, ["l_orderkey"], order, "pos").select(
        "l_orderkey", "pos", "l_quantity", "l_linenumber")


def running_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's running sum of event values after every event."""
    events = _t(spark, root, "events").select("user_id", "ts", "event_id", "value")
    out = R.running_total(events, "user_id", ["ts", "event_id"], "value", F.to_date("ts"))
    return out.select("user_id", "ts", "event_id", "running")


def distinct_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, event type) pairs."""
    return R.distinct_rows(_t(spark, root, "events"), ["user_id", "event_type"])


def assign_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Every part with its size band, each band written to an output of its own."""
    part = _t(spark, root, "part")
    banded = part.select("p_partkey", "p_size", R.assign_bands(F.col("p_size")).alias("band"))
    out = new_work_dir(spark, "bands")
    write_routed(banded, out, "band")
    return spark.read.schema(banded.schema).parquet(out)


def daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales total and distinct sellers of the five earliest ship days; items without a date are left out.

    Prices are summed as decimals so the total does not depend on the
    order in which partial sums meet.
    """
    items = _t(spark, root, "lineitem")
    per_day = (items.where(F.col("l_shipdate").isNotNull()).groupBy(F.to_date("l_shipdate").alias("day"))
               .agg(F.sum(F.col("l_extendedprice").cast("decimal(20,2)")).cast("double").alias("total"),
                    F.count_distinct("l_suppkey").alias("sellers")))
    return R.first_n(per_day, [F.col("day")], 5)


def format_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Every nation rendered as 'Key: <key>, Value: <name>'."""
    nation = _t(spark, root, "nation")
    return R.format_rows(nation, "Key: %s, Value: %s", ["n_nationkey", "n_name"]).select(
        "n_nationkey", "line")


NATIONS_OF_REGION = """
SELECT n_nationkey, n_name FROM nation JOIN region ON n_regionkey = r_regionkey
WHERE r_name = :r_name"""


def run_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Nations of the region named by a bound parameter."""
    views = {"nation": _t(spark, root, "nation"), "region": _t(spark, root, "region")}
    return run_sql(spark, NATIONS_OF_REGION, {"r_name": "ASIA"}, views)


def row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of track rows, repeats included."""
    return R.row_count(_t(spark, root, "patrol_tracks"))


def filter_time_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Incidents dispatched in [2024-03-10, 2024-03-17)."""
    inc = _t(spark, root, "incidents")
    return R.filter_time_range(inc, "dispatch_time", "2024-03-10 00:00:00",
                               "2024-03-17 00:00:00").select("incident_id", "dispatch_time")


def filter_compound_job(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that are low-priority traffic cases or lie in districts D01-D04."""
    inc = _t(spark, root, "incidents")
    cond = (((F.col("category") == "traffic") & (F.col("priority") < 3))
            | F.col("district").rlike("^D0[1-4]$"))
    return R.filter_rows(inc, cond).select("incident_id", "category", "priority", "district")


def collections_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer: order keys, distinct priorities and order counts per status."""
    counts = orders.groupBy("o_custkey", "o_orderstatus").agg(F.count(F.lit(1)).alias("n"))
    per_status = counts.where(F.col("o_orderstatus").isNotNull()).groupBy("o_custkey").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("o_orderstatus", "n"))))
        .alias("statuses"))
    lists = orders.groupBy("o_custkey").agg(
        F.sort_array(F.collect_list("o_orderkey")).alias("keys"),
        F.sort_array(F.collect_set("o_orderpriority")).alias("priorities"))
    per_status = per_status.withColumnRenamed("o_custkey", "_ck")
    same = lists["o_custkey"].eqNullSafe(per_status["_ck"])
    return lists.join(per_status, same, "left").select(
        "o_custkey", "keys", "priorities",
        F.coalesce("statuses", F.create_map().cast("map<string,bigint>")).alias("statuses"))


def pack_collections(df: DataFrame) -> DataFrame:
    """Collections of ``collections_per_customer`` packed into delimited text."""
    return df.select("o_custkey", C.pack_list(F.col("keys")).alias("keys_txt"),
                     C.pack_list(F.col("priorities")).alias("priorities_txt"),
                     C.pack_map(F.col("statuses")).alias("statuses_txt"))


def unpack_collections(df: DataFrame) -> DataFrame:
    """Packed text back into typed collections."""
    return df.select("o_custkey", C.unpack_list(F.col("keys_txt"), "bigint").alias("keys"),
                     C.unpack_set(F.col("priorities_txt")).alias("priorities"),
                     C.unpack_map(F.col("statuses_txt"), "bigint").alias("statuses"))


def pack_collections_job(spark: SparkSession, root: str) -> DataFrame:
    """Order collections of each customer packed as text."""
    return pack_collections(collections_per_customer(_t(spark, root, "orders")))


def unpack_collections_job(spark: SparkSession, root: str) -> DataFrame:
    """Packed order collections unpacked again."""
    return unpack_collections(pack_collections_job(spark, root))


def read_matching_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Viewing log rows whose delivery file is from 1-15 March 2024 and not hour 23."""
    logs = _t(spark, root, "tv_logs")
    return select_matching(logs, "file_name", r"viewlog_202403(0[1-9]|1[0-5])_", r"_23\.txt$").select(
        "log_id", "file_name")


def manage_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Table lifecycle on a copy of ``nation``: create, keep, replace, test, list and drop.

    Returns one row per step with the table's row count or existence after it.
    """
    name = "nation_" + new_work_dir(spark, "t").rsplit("-", 1)[-1][:12]
    location = new_work_dir(spark, "warehouse")
    nation = _t(spark, root, "nation")
    steps = []
    T.create_table(spark, name, "n_nationkey int, n_name string, n_regionkey int", location)
    nation.write.mode("append").insertInto(name)
    steps.append(("create", spark.table(name).count()))
    T.create_table(spark, name, "n_nationkey int, n_name string, n_regionkey int", location)
    steps.append(("create_keep", spark.table(name).count()))
    T.create_table(spark, name, "n_nationkey int, n_name string, n_regionkey int",
                   location + "-replaced", replace=True)
    steps.append(("create_replace", spark.table(name).count()))
    steps.append(("exists", int(T.table_exists(spark, name))))
    listed = T.list_tables(spark).where(F.col("name") == name).count()
    steps.append(("list", listed))
    T.drop_table(spark, name)
    steps.append(("exists_after_drop", int(T.table_exists(spark, name))))
    return spark.createDataFrame(steps, "step string, value long")


# ---------------------------------------------------------------- reference SQL

READ_MATCHING_FILES_SQL = r"""SELECT log_id, file_name FROM tv_logs
WHERE regexp_matches(file_name, 'viewlog_202403(0[1-9]|1[0-5])_') AND NOT regexp_matches(file_name, '_23\.txt$')"""

EQUI_JOIN_SQL = """SELECT o_orderkey, o_custkey, l_partkey, l_linenumber, l_quantity
FROM orders JOIN lineitem ON o_orderkey = l_orderkey"""

TOP_PER_GROUP_SQL = """SELECT o_custkey, o_orderkey, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rn FROM orders)
WHERE rn = 1"""

NUMBER_ROWS_SQL = """
WITH a AS (SELECT o_orderkey, o_custkey, o_orderstatus,
             row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rn_after FROM orders),
b AS (SELECT o_orderkey, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS rn_before
      FROM orders WHERE o_orderstatus = 'F')
SELECT a.o_orderkey, o_custkey, CAST(rn_before AS INTEGER) AS rn_before, CAST(rn_after AS INTEGER) AS rn_after
FROM a JOIN b USING (o_orderkey) WHERE o_orderstatus = 'F'"""

GROUP_ROWS_SQL = """SELECT o_custkey, list({'o_orderkey': o_orderkey, 'o_custkey': o_custkey, 'o_orderstatus': o_orderstatus,
  'o_totalprice': o_totalprice, 'o_orderdate': o_orderdate, 'o_orderpriority': o_orderpriority}
  ORDER BY o_orderkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority) AS orders
FROM orders GROUP BY o_custkey"""

TOTAL_SORT_SQL = """SELECT row_number() OVER (ORDER BY o_orderdate NULLS FIRST, o_totalprice DESC NULLS LAST, o_orderkey) AS pos,
  o_orderkey, o_orderdate, o_totalprice FROM orders"""

SECONDARY_SORT_SQL = """SELECT l_orderkey, CAST(row_number() OVER (PARTITION BY l_orderkey
  ORDER BY coalesce(l_quantity, 0), coalesce(l_linenumber, 0)) AS INTEGER) AS pos, l_quantity, l_linenumber FROM lineitem"""

RUNNING_TOTAL_SQL = """SELECT user_id, ts, event_id, coalesce(sum(value) OVER (PARTITION BY user_id
  ORDER BY ts NULLS FIRST, event_id NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running
FROM events"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, event_type FROM events"

ASSIGN_BANDS_SQL = """SELECT p_partkey, p_size, CASE WHEN p_size <= 20 THEN 'low' WHEN p_size <= 50 THEN 'mid'
  WHEN p_size > 50 THEN 'high' END AS band FROM part"""

DAILY_SALES_SQL = """SELECT CAST(l_shipdate AS DATE) AS day, CAST(sum(CAST(l_extendedprice AS DECIMAL(20,2))) AS DOUBLE) AS total,
  count(DISTINCT l_suppkey) AS sellers FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 5"""

FORMAT_ROWS_SQL = """SELECT n_nationkey, 'Key: ' || coalesce(CAST(n_nationkey AS VARCHAR), 'null') || ', Value: '
  || coalesce(n_name, 'null') AS line FROM nation"""

RUN_SQL_SQL = """SELECT n_nationkey, n_name FROM nation JOIN region ON n_regionkey = r_regionkey WHERE r_name = 'ASIA'"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM patrol_tracks"

FILTER_TIME_RANGE_SQL = """SELECT incident_id, dispatch_time FROM incidents
WHERE dispatch_time >= TIMESTAMP '2024-03-10 00:00:00' AND dispatch_time < TIMESTAMP '2024-03-17 00:00:00'"""

FILTER_COMPOUND_SQL = """SELECT incident_id, category, priority, district FROM incidents
WHERE (category = 'traffic' AND priority < 3) OR regexp_full_match(district, 'D0[1-4]')"""

_COLLECTIONS = """
WITH st AS (SELECT o_custkey, o_orderstatus, count(*) AS n FROM orders WHERE o_orderstatus IS NOT NULL GROUP BY ALL),
m AS (SELECT o_custkey, string_agg(replace(replace(o_orderstatus, chr(1), ''), chr(2), '') || chr(2) || n, chr(1)
        ORDER BY o_orderstatus) AS statuses_txt FROM st GROUP BY o_custkey),
k AS (SELECT o_custkey, coalesce(string_agg(CAST(o_orderkey AS VARCHAR), chr(1) ORDER BY o_orderkey), '') AS keys_txt,
        list(o_orderkey ORDER BY o_orderkey) FILTER (WHERE o_orderkey IS NOT NULL) AS keys FROM orders GROUP BY o_custkey),
pr AS (SELECT o_custkey, string_agg(p, chr(1) ORDER BY p) AS priorities_txt, list(o_orderpriority ORDER BY o_orderpriority) AS priorities
       FROM (SELECT DISTINCT o_custkey, o_orderpriority, replace(replace(o_orderpriority, chr(1), ''), chr(2), '') AS p
             FROM orders WHERE o_orderpriority IS NOT NULL) GROUP BY o_custkey),
c AS (SELECT DISTINCT o_custkey FROM orders)
"""

PACK_COLLECTIONS_SQL = _COLLECTIONS + """
SELECT c.o_custkey, coalesce(keys_txt, '') AS keys_txt, coalesce(priorities_txt, '') AS priorities_txt,
       coalesce(statuses_txt, '') AS statuses_txt
FROM c LEFT JOIN k ON c.o_custkey IS NOT DISTINCT FROM k.o_custkey
LEFT JOIN pr ON c.o_custkey IS NOT DISTINCT FROM pr.o_custkey
LEFT JOIN m ON c.o_custkey IS NOT DISTINCT FROM m.o_custkey"""

UNPACK_COLLECTIONS_SQL = _COLLECTIONS + """,
s2 AS (SELECT o_custkey, map_from_entries(list({'k': o_orderstatus, 'v': n} ORDER BY o_orderstatus)) AS statuses
       FROM st GROUP BY o_custkey)
SELECT c.o_custkey, coalesce(keys, []) AS keys, coalesce(priorities, []) AS priorities,
       coalesce(statuses, MAP {}) AS statuses
FROM c LEFT JOIN k ON c.o_custkey IS NOT DISTINCT FROM k.o_custkey
LEFT JOIN pr ON c.o_custkey IS NOT DISTINCT FROM pr.o_custkey
LEFT JOIN s2 ON c.o_custkey IS NOT DISTINCT FROM s2.o_custkey"""
