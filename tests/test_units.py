"""Unit and property tests on small inputs built in the test, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile

from pyspark.sql import functions as F

from kestrel.functions import packing as C
from kestrel.functions.dates import week_parts
from kestrel.operators import keyed, relational
from kestrel.plans import audience, patrol, sync, text
from kestrel.streaming import jobs as S
from kestrel.streaming.tables import MergedTable, run_merges


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(
        tuple(r) for r in df.collect())


# ---------------------------------------------------------------- viewing logs

# Made-up viewing log lines for the test: upper-case names, an entity, a
# view over midnight, an HH:mm clock that ends its line, a truncated element
# and a line without a box.
LINES = [
    '<StbLog><WIC card="K1" stbNum="B1" date="2024-03-01"><A e="10:05:10" s="10:00:00" sn="Sun &amp; Sea" '
    'p="Show%2812%29" /><A e="00:10:00" s="23:50:00" sn="News" p="Late+Night" /></WIC></StbLog>',
    '<StbLog><wic card="K2" STBNUM="B2" DATE="2024-03-01"><a E="10:01:00" S="10:00:30" SN="News" P="A" />'
    '<a e="10:02:00" s="10:01" sn="News" p="B" /><a e="10:03:00" s="10:02:00" sn="News" p="C" /></wic>',
    '<StbLog><WIC card="K3" stbNum="B3" date="2024-03-01"><A e="11:00:00" s="10:30:00" sn="News" p="D" />'
    '<A e="12:00:00" s="11:00',
    '<StbLog><WIC card="K4" date="2024-03-01"><A e="11:00:00" s="10:30:00" sn="News" p="E" /></WIC>',
]


def test_parse_viewing_logs_rules(spark):
    lines = spark.createDataFrame([(x,) for x in LINES + [LINES[0]]], "line string")
    got = rows(audience.parse_viewing_logs(lines))
    assert got == sorted([
        ("B1", "2024-03-01", "Sun & Sea", "Show", 36000, 36310, 310),
        ("B1", "2024-03-01", "News", "Late Night", 85800, 600, 1200),
        ("B2", "2024-03-01", "News", "A", 36030, 36060, 30),
        ("B3", "2024-03-01", "News", "D", 37800, 39600, 1800),
    ])


def test_touched_minutes_edges(spark):
    df = spark.createDataFrame([(0, 59), (59, 120), (85800, 600), (3700, 3650), (86761, 86800)],
                               "start_s int, end_s int")
    got = [r[0] for r in df.select(audience.touched_minutes(F.col("start_s"), F.col("end_s"))).collect()]
    assert got[0] == [0]
    assert got[1] == [0, 1, 2]
    assert got[2] == list(range(1430, 1440))
    assert got[3] == []
    assert got[4] == [1446]


def test_ratings_share_uses_all_channels(spark):
    views = spark.createDataFrame(
        [("b1", "d", "c1", "p", 0, 100, 100), ("b2", "d", "c2", "p", 0, 30, 30),
         ("b1", "d", "c2", "p", 0, 10, 10)],
        "box_id string, day string, channel string, program string, start_s int, end_s int, duration int")
    got = {(r.channel, r.minute): (r.rating, r.reach, r.share)
           for r in audience.ratings(views, "channel", 100).collect()}
    assert got[("c1", 0)] == (1.0, 1.0, 50.0)
    assert got[("c2", 0)] == (2.0, 0.0, 100.0)
    assert got[("c1", 1)] == (1.0, 1.0, 100.0)


# ---------------------------------------------------------------- spatial

def _points(spark, n, seed, key):
    rnd = random.Random(seed)
    data = [(i, rnd.uniform(0, 3000), rnd.uniform(0, 3000)) for i in range(n)]
    data += [(n, None, 5.0), (n + 1, 1000.0, 1000.0), (n + 1, 1000.0, 1000.0)]
    return spark.createDataFrame(data, f"{key} long, x double, y double"), data


def test_spatial_plans_have_no_nested_loops(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for job in (patrol.classify_roads_job, patrol.radius_join_job, audience.channel_ratings_job):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_zero_length_segment_is_a_point(spark):
    verts = spark.createDataFrame(
        [(1, 7, "r", 1, 10.0, 10.0), (2, 7, "r", 2, 10.0, 10.0), (3, 7, "r", 3, 0.0, 5.0),
         (4, 8, "s", 1, 1.0, 1.0)],
        "vertex_id long, road_id long, road_name string, seq int, x double, y double")
    segs = patrol.road_segments(verts)
    assert rows(segs, "road_id", "seg", "length") == [(7, 1, 0.0)]


# ---------------------------------------------------------------- aggregates and text


def test_anagram_groups(spark):
    docs = spark.createDataFrame([("stream master tamers\nmaters stream x",), ("Ab bA ab",)], "text string")
    got = rows(text.anagram_groups(docs))
    assert got == [("Ab", "Ab,bA", 2), ("aemrst", "master,maters,stream,tamers", 4)]


def test_word_count_keeps_case_and_unicode(spark):
    docs = spark.createDataFrame([("a  A\ta\n星河 a,",), (None,), ("",)], "text string")
    assert rows(text.word_count(docs)) == [("A", 1), ("a", 2), ("a,", 1), ("星河", 1)]


# ---------------------------------------------------------------- keyed tables and sync

def test_pack_then_unpack_round_trip(spark):
    df = spark.createDataFrame([(1, [3, 1], ["b", "a\u0001"], {"F": 2}), (2, [], [], {})],
                               "k long, l array<long>, s array<string>, m map<string,long>")
    packed = df.select("k", C.pack_list(F.col("l")).alias("l"), C.pack_list(F.col("s")).alias("s"),
                       C.pack_map(F.col("m")).alias("m"))
    back = packed.select("k", C.unpack_list(F.col("l"), "bigint").alias("l"),
                         C.unpack_set(F.col("s")).alias("s"), C.unpack_map(F.col("m"), "bigint").alias("m"))
    got = {r.k: (r.l, r.s, r.m) for r in back.collect()}
    assert got[1] == ([3, 1], ["a", "b"], {"F": 2})
    assert got[2] == ([], [], {})


def test_upsert_keeps_stored_values_for_nulls(spark):
    table = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id long, s string, v double")
    updates = spark.createDataFrame([(2, None, 5.0), (3, "c", None)], "id long, s string, v double")
    assert rows(keyed.upsert(table, updates, "id")) == [(1, "a", 1.0), (2, "b", 5.0), (3, "c", None)]


def test_from_cells_takes_latest_version(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    cells = spark.createDataFrame([("k", "info", "a", "old", t0), ("k", "info", "a", "new", t1),
                                   ("k", "info", "b", "x", t0)],
                                  "row_key string, family string, qualifier string, value string, version timestamp_ntz")
    assert rows(keyed.from_cells(cells, "row_key", ["a", "b", "c"])) == [("k", "new", "x", None)]


def test_apply_changes_twice_equals_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = lambda n: spark.read.parquet(os.path.join(root, f"{n}.parquet"))
    mark = sync.current_mark(t("sync_state"))
    pending = sync.pending_changes(t("position_log"), mark)
    once = sync.apply_changes(t("position_copy"), t("positions"), pending)
    twice = sync.apply_changes(once, t("positions"), pending)
    assert rows(once) == rows(twice)


def test_run_sync_writes_snapshot_then_state(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="sync-")
    state = os.path.join(work, "state")
    spark.read.parquet(os.path.join(root, "sync_state.parquet")).write.parquet(state)
    p = lambda n: os.path.join(root, f"{n}.parquet")
    out = sync.run_sync(spark, p("positions"), p("position_log"), p("position_copy"), state,
                        os.path.join(work, "snapshots"))
    top = spark.read.parquet(p("position_log")).agg(F.max("id")).first()[0]
    assert sync.current_mark(spark.read.parquet(state)) == top
    assert out.endswith(f"mark={top}")
    again = sync.run_sync(spark, p("positions"), p("position_log"), out, state, os.path.join(work, "snapshots"))
    assert again == out


# ---------------------------------------------------------------- ordering helpers

def test_global_position_and_running_total(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(1, 3), rnd.randint(0, 50), i % 7, rnd.choice([None, 1.0, 2.5])) for i in range(300)]
    df = spark.createDataFrame(data, "k long, t long, e long, v double").repartition(5)
    pos = relational.with_global_position(df, [F.col("t").desc(), F.col("k"), F.col("e"), F.col("v")])
    got = [(r.t, r.k, r.e) for r in pos.orderBy("pos").collect()]
    assert [r.pos for r in pos.collect()] and sorted(r.pos for r in pos.collect()) == list(range(1, 301))
    assert got == [(t, k, e) for k, t, e, _ in sorted(data, key=lambda r: (-r[1], r[0], r[2], r[3] is not None, r[3] or 0))]
    run = relational.running_total(df, "k", ["t", "e"], "v", F.floor(F.col("t") / 10))
    for r in run.collect():
        want = sum(v or 0 for k, t, e, v in data if k == r.k and (t, e) <= (r.t, r.e))
        assert abs(r.running - want) < 1e-9


def test_rank_within_matches_rank(spark):
    data = [("c", "s", g) for g in [5, 3, 5, 1]] + [("c", None, 2)]
    df = spark.createDataFrame(data, "class string, subject string, grade long")
    got = sorted((tuple(r) for r in relational.rank_within(df, ["class", "subject"], "grade").collect()), key=repr)
    want = [("c", "s", 5, 1), ("c", "s", 5, 1), ("c", "s", 3, 3), ("c", "s", 1, 4), ("c", None, 2, 1)]
    assert got == sorted(want, key=repr)


def test_week_keys_examples(spark):
    df = spark.createDataFrame([("2014-12-28",), ("2014-12-29",), ("2016-01-01",)], "d string")
    _, _, key = week_parts(F.to_date("d"))
    assert [r[0] for r in df.select(key).collect()] == ["2014_52", "2015_01", "2016_01"]


# ---------------------------------------------------------------- streams

def test_stream_restart_neither_loses_nor_repeats(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    schema = "id long, text string"
    spark.createDataFrame([(1, "a b"), (2, "b")], schema).write.mode("append").parquet(src)

    def run():
        stream = S.stream_files(spark, src, schema)
        S.run_append(stream, os.path.join(work, "out"), os.path.join(work, "ck")).awaitTermination()
        words = S.words(S.stream_files(spark, src, schema))
        counts = MergedTable(spark, os.path.join(work, "wc"), words.schema, S.sum_words)
        run_merges(words, counts, os.path.join(work, "ck2")).awaitTermination()
        return counts.rows()

    run()
    run()
    spark.createDataFrame([(3, "b c"), (3, "b c")], schema).write.mode("append").parquet(src)
    wc = run()
    assert rows(spark.read.parquet(os.path.join(work, "out")), "id") == [(1,), (2,), (3,), (3,)]
    assert rows(wc) == [("a", 1), ("b", 4), ("c", 2)]


def test_number_within_hot_group(spark):
    rnd = random.Random(9)
    data = [(0 if i % 3 == 0 else rnd.randint(1, 40), rnd.randint(0, 1000), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k long, v long, id long").repartition(6)
    got = {r.id: r.rn for r in relational.number_within(df, ["k"], [F.col("v").desc(), F.col("id")]).collect()}
    by_key = {}
    for k, v, i in sorted(data, key=lambda r: (r[0], -r[1], r[2])):
        by_key.setdefault(k, []).append(i)
    want = {i: n + 1 for ids in by_key.values() for n, i in enumerate(ids)}
    assert got == want


def test_clock_duration_and_lookup_join(spark):
    from kestrel.functions.dates import clock_duration, clock_seconds
    df = spark.createDataFrame([("23:50:00", "00:10:00"), ("10:00", "10:01:30"), ("24:05:61", "x")],
                               "s string, e string")
    assert [r[0] for r in df.select(clock_duration(clock_seconds(F.col("s")), clock_seconds(F.col("e")))).collect()] == [1200, 90, None]
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "k long, v string")
    lookup = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    assert rows(relational.lookup_join(facts, lookup, "k"), "k", "name") == [(1, "one"), (2, "two")]


def test_batch_word_counts_add_up_to_word_count(spark):
    from kestrel.plans import streams
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    per_batch = streams.stream_batch_word_count_job(spark, root)
    total = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    assert rows(total) == rows(text.word_count_job(spark, root))


def test_manage_tables_steps(spark):
    from kestrel.plans import reports
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = dict(rows(reports.manage_tables_job(spark, root)))
    n = spark.read.parquet(os.path.join(root, "nation.parquet")).count()
    assert got == {"create": n, "create_keep": n, "create_replace": 0, "exists": 1, "list": 1,
                   "exists_after_drop": 0}


def test_user_day_tasks_reads_one_month(spark):
    from kestrel.plans import tasks
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(os.path.join(root, "user_tasks.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="tasks-"), "by_month")
    tasks.write_by_month(table, path)
    stored = spark.read.parquet(path)
    some = table.where(F.col("state") == "1").orderBy("row_key").first()
    user, day = some.row_key.rsplit("_", 1)[0], some.row_key.rsplit("_", 1)[1][:8]
    got = tasks.user_day_tasks(stored, user, day)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    want = tasks.scan_user_day(table).where((F.col("user") == user) & (F.col("day") == day))
    assert sorted(r.row_key for r in got.collect()) == sorted(r.row_key for r in want.collect())


def test_per_batch_counts_follow_file_boundaries(spark):
    src = tempfile.mkdtemp(prefix="batches-src-")
    work = tempfile.mkdtemp(prefix="batches-work-")
    schema = "text string"
    for i, txt in enumerate(["a a b", "b c", "a"]):
        spark.createDataFrame([(txt,)], schema).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    # Each file lands in its own folder; read them all as one stream.
    stream = S.stream_files(spark, os.path.join(src, "*"), schema, max_files_per_trigger=1)
    out = os.path.join(work, "out")

    def write(batch, batch_id):
        S.batch_word_counts(batch, batch_id).write.mode("overwrite").parquet(os.path.join(out, f"b={batch_id}"))
    (stream.writeStream.option("checkpointLocation", os.path.join(work, "ck")).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out)
    per_batch = sorted(tuple(sorted((r["word"], r["count"]) for r in got.where(F.col("batch_id") == b).collect()))
                       for b in range(3))
    assert per_batch == sorted([(("a", 1),), (("a", 2), ("b", 1)), (("b", 1), ("c", 1))])


def test_hot_group_spans_several_sort_partitions(spark):
    data = [(0 if i % 3 == 0 else i % 50 + 1, i) for i in range(6000)]
    df = spark.createDataFrame(data, "k long, v long").repartition(8)
    # Small test data would otherwise be merged back into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = (df.orderBy("k", "v").withColumn("p", F.spark_partition_id())
                 .where(F.col("k") == 0).select("p").distinct().count())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1


def test_near_pairs_are_not_shuffled(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = patrol.radius_pairs_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*dist#", plan)


def test_lists_of_near_points_are_made_without_a_shuffle_of_pairs(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = patrol.radius_join_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(incident_id" not in plan


def test_ratings_plan_shuffles_each_view_once_and_then_only_summed_changes(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = audience.channel_ratings_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line" not in plan
    by_box = plan.rindex("Exchange hashpartitioning(day")
    views, counts = plan[by_box:], plan[:by_box]
    assert ["box_id" in line for line in plan.splitlines() if "Exchange hash" in line].count(True) == 1
    assert "box_id" in views.splitlines()[0] and "sequence(" not in views  # no row for each minute
    assert "partial_sum(viewers" in counts[counts.rindex("Exchange hashpartitioning(channel"):]


def test_ratings_shuffle_nothing_that_has_a_row_for_each_minute(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = audience.program_ratings_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3
    assert "explode(" in plan[:plan.index("Exchange hashpartitioning(")]


def test_ratings_of_views_over_hours_gaps_and_odd_clocks(spark):
    # (box, channel, start, end) in seconds: over full hours, up to one, from one, repeated, overlapping, past 24:00 and over midnight.
    views = [(1, "a", 3_000, 11_000), (1, "a", 3_000, 11_000), (1, "a", 7_100, 7_199), (2, "a", 7_200, 7_230), (2, "b", 3_540, 3_599), (3, "b", 3_600, 3_700),
             (3, "a", 3_650, 3_660), (4, "", 90_000, 97_300), (5, "b", 86_000, 60), (5, "b", 20_000, 19_000)]
    boxes, reached, everyone = {}, {}, {}
    for box, channel, start, end in views:
        for minute in range(start // 60, (1439 if end // 3600 < start // 3600 else end // 60) + 1):
            boxes.setdefault((channel, minute), set()).add(box)
            everyone.setdefault(minute, set()).add(box)
            if end - start > 60:
                reached.setdefault((channel, minute), set()).add(box)
    want = sorted((c, m, float(len(b)), float(len(reached.get((c, m), ()))), len(b) / len(everyone[m]) * 100) for (c, m), b in boxes.items())
    found = audience.ratings(spark.createDataFrame([(str(b), "d", c, s, e) for b, c, s, e in views], "box_id string, day string, channel string, start_s int, end_s int"), universe=100)
    assert sorted(tuple(r) for r in found.drop("day").collect()) == want


def test_no_audience_exchange_carries_raw_lines(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = audience.parse_viewing_logs_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digest" in plan and "hashpartitioning(line" not in plan


def test_each_clock_is_read_once_before_the_shuffle(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = audience.expand_minutes_job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(") == 2 and "RLIKE(" not in plan[:plan.index("Aggregate [digest")]


def test_odd_clocks_end_a_line_or_count_in_full(spark):
    # Made-up clocks: (text, seconds); None ends the line.
    clocks = [("1:2:3", 3723), ("0024:61:75", 90135), ("1:2:3\n", 3723), (" 1:2:3", None), ("1:2", None), ("1:2:3:4", None), ("1::3", None), ("+1:2:3", None),
              ("99999999999:0:0", None), ("600000:0:0", None), ("596523:14:07", 2**31 - 1)]
    lines = [(f'<WIC stbNum="{i}" date="d"><A e="{c}" s="0:0:0" sn="c" p="p" /></WIC>',) for i, (c, _) in enumerate(clocks)]
    for distinct in (True, False):
        views = audience.parse_viewing_logs(spark.createDataFrame(lines, "line string"), distinct=distinct)
        assert {int(r.box_id): r.end_s for r in views.collect()} == {i: s for i, (_, s) in enumerate(clocks) if s is not None}


def test_corridor_join_broadcasts_the_checked_road_cells(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = patrol.corridor_join_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
