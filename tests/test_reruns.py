"""Jobs given twice, repeated updates and rows without a key keep what they should."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.plans import audience, reports, sync
from kestrel.sources import documents, tables
from tests.helpers import data_root


def _write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sync_can_be_given_again_and_goes_on_from_its_own_copy(spark, tmp_path):
    source, log, copy, state = (str(tmp_path / n) for n in ("source", "log", "copy", "state"))
    table, entry = "id long, v string", "id long, table_id long, opertation_type int"
    _write(spark, source, [(1, "new"), (2, "b"), (3, "c")], table)
    _write(spark, copy, [(1, "old"), (2, "b")], table)
    _write(spark, state, [(1, 10, 1, 0)], "id int, max_id long, is_exe int, signal int")
    spark.read.parquet(state).withColumn("record_time", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(state + "s")
    _write(spark, log, [(9, 2, 0), (11, 1, 2)], entry)

    def run():
        return _rows(spark.read.parquet(sync.run_sync(spark, source, log, copy, state + "s", str(tmp_path / "snapshots"))))

    assert run() == run() == [(1, "new"), (2, "b")]
    _write(spark, log, [(12, 3, 1)], entry)
    assert run() == run() == [(1, "new"), (2, "b"), (3, "c")]
    assert sync.current_mark(spark.read.parquet(state + "s")) == 12


def test_first_sync_with_an_empty_log_has_a_mark(spark):
    source = spark.createDataFrame([(1,)], "id long")
    log = spark.createDataFrame([], "id long, table_id long, opertation_type int")
    state = spark.createDataFrame([], "id int, max_id long, is_exe int, signal int, record_time timestamp")
    assert sync.sync_table(source, log, source, state)[1:] == (None, 0)


def test_documents_append_and_upsert(spark, tmp_path):
    schema, path = "_id string, v long", str(tmp_path / "a")
    first, second = (spark.createDataFrame(r, schema) for r in ([("x", 1), ("y", 1)], [("y", 2), ("y", 3), ("z", 1)]))
    documents.write_documents(first, path=path)
    documents.write_documents(second, path=path)
    assert documents.read_documents(spark, path=path, schema=schema).count() == 5
    documents.write_documents(second, path=str(tmp_path / "b"), existing=first)
    assert _rows(documents.read_documents(spark, path=str(tmp_path / "b"), schema=schema)) == [("x", 1), ("y", 3), ("z", 1)]


def test_replaced_table_starts_empty(spark, tmp_path):
    where = str(tmp_path / "t")
    for _ in range(2):
        tables.create_table(spark, "replaced_here", "v long", where, replace=True)
        assert spark.table("replaced_here").count() == 0
        spark.sql("INSERT INTO replaced_here VALUES (1), (2)")
    assert spark.table("replaced_here").count() == 2
    tables.drop_table(spark, "replaced_here")


def test_updates_of_one_key_apply_in_order(spark):
    schema = "k long, at long, a string, b string"
    table = spark.createDataFrame([(1, 0, "a0", "b0"), (2, 0, "a0", None)], schema)
    updates = spark.createDataFrame([(1, 2, "a2", None), (1, 1, "z1", "b1"), (3, 1, None, "b1")], schema)
    assert _rows(keyed.upsert(table, updates, "k", "at").select("k", F.coalesce("a", F.lit("-")), F.coalesce("b", F.lit("-")))) == [
        (1, "a2", "b1"), (2, "a0", "-"), (3, "-", "b1")]


def test_cells_become_typed_columns_of_one_family(spark):
    cells = spark.createDataFrame([(1, "f", "n", "7", 1), (1, "f", "n", "8", 2), (1, "g", "n", "9", 3), (1, "f", "t", "x", 1)],
                                  "k long, family string, qualifier string, value string, version long")
    assert keyed.from_cells(cells, "k", {"n": "int", "t": "int"}, "f").collect() == [(1, 8, None)]


def test_bulk_load_returns_the_written_rows(spark, tmp_path):
    out = keyed.bulk_load(spark.range(5000).withColumn("k", F.sha2(F.col("id").cast("string"), 256)), "k", str(tmp_path / "b"))
    spans = out.groupBy("bucket").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    assert out.count() == 5000 and all(a.hi < b.lo for a, b in zip(spans, spans[1:]))


def test_an_overflowing_clock_costs_the_rest_of_its_line(spark):
    line = ('<StbLog><WIC stbNum="1" date="2024-03-01"><A e="00:10:00" s="00:00:00" sn="c" p="p"/>'
            '<A e="999999:00:00" s="00:00:00" sn="c" p="p"/></WIC></StbLog>')  # made up for the test
    assert [r.end_s for r in audience.parse_viewing_logs(spark.createDataFrame([(line,)], "line string")).collect()] == [600]


def test_bands_and_daily_sales(spark, tmp_path):
    assert {r.band for r in reports.assign_bands_job(spark, data_root("sf0.001")).select("band").distinct().collect()} <= {
        "low", "mid", "high", None}
    items = [("2024-01-0%d" % d, 10.0, 1) for d in range(1, 7)] + [(None, 99.0, 2)]
    _write(spark, str(tmp_path / "lineitem.parquet"), items, "l_shipdate string, l_extendedprice double, l_suppkey long")
    assert [str(r.day)[-1] for r in reports.daily_sales_job(spark, str(tmp_path)).collect()] == list("12345")
