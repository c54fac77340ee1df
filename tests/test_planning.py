"""Hand-worked cases of the patrol, traffic, audience, profile and tag jobs, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.plans import interests, patrol, profiles, response, sync, traffic, viewers
from kestrel.streaming import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 8) + dt.timedelta(minutes=minute)


def test_segments_that_share_a_number_keep_their_own_counts(spark):
    # The second and third vertex have the same number; all points lie near the first segment.
    vertices = spark.createDataFrame([(1, 7, 1, 100.0, 100.0), (2, 7, 2, 200.0, 100.0), (3, 7, 2, 900.0, 100.0), (4, 7, 3, 900.0, 900.0)],
                                     "vertex_id long, road_id long, seq int, x double, y double")
    points = [(i, 890.0, 700.0 + i, _at(i)) for i in range(3)]
    tracks = spark.createDataFrame(points, "id long, x double, y double, insert_time timestamp_ntz")
    incidents = spark.createDataFrame(points[:1], "incident_id long, x double, y double, dispatch_time timestamp_ntz")
    segments = patrol.road_segments(vertices)
    assert _rows(patrol.segment_coverage(segments, tracks).select("seg", "segment", "points_all")) == [(1, 1, 0), (2, 2, 0), (2, 3, 3)]
    assert _rows(patrol.road_incidents(patrol.segment_incident_counts(segments, incidents))) == [(7, 1)]
    assert _rows(patrol.road_report(vertices, tracks, incidents).select("segments", "blind_segments_all", "incidents_all")) == [(3, 3, 1)]


def test_a_road_is_blind_on_a_day_without_points(spark):
    vertices = spark.createDataFrame([(1, 7, 1, 100.0, 100.0), (2, 7, 2, 200.0, 100.0)],
                                     "vertex_id long, road_id long, seq int, x double, y double")
    day = 24 * 60
    tracks = spark.createDataFrame([(i, 150.0, 110.0, _at(day + i)) for i in range(20)], "id long, x double, y double, insert_time timestamp_ntz")
    incidents = spark.createDataFrame([(i, 150.0, 100.0, _at(d * day)) for i, d in enumerate((0, 0, 1, 3))],
                                      "incident_id long, x double, y double, dispatch_time timestamp_ntz")
    trend = patrol.road_coverage_trend(vertices, tracks, incidents).select(F.dayofmonth("day"), "blind_segments", "blind", "incidents", "change")
    assert _rows(trend) == [(1, 1, True, 2, None), (2, 0, False, 1, "closed"), (4, 1, True, 1, "opened")]


def test_chains_and_large_groups_are_one_person(spark):
    groups = [(None, [i, i + 1], 1000 + i) for i in range(10, 70)] + [(None, list(range(500, 3000)), 5), (None, [None, 700, 99_999], 6)]
    users = [(1, None, None), (1, None, None), (500, None, None), (None, None, 7)]
    docs = spark.createDataFrame(groups + users, "u long, related_id array<long>, union_id long")
    found = {r.u: (r.person, r.users) for r in profiles.resolve_identities(docs).collect()}
    assert len(found) == 1 + 61 + 2501
    assert found[1] == (1, 1) and found[70] == found[10] == (10, 61) and found[99_999] == found[2999] == (500, 2501)
    assert profiles.resolve_identities(docs.limit(0)).collect() == []


def _line(ms, msisdn="1", host="h", site="news", up="1", down="2", status="200", apmac="a"):
    return "\t".join(map(str, (ms, msisdn, apmac, "b", host, site, 1, 1, up, down, status)))


@pytest.fixture
def logs(spark, tmp_path):
    """Adds files of made-up access lines to a table that grows."""
    def add(*lines):
        spark.createDataFrame([("f", line) for line in lines], "file_name string, line string").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "access_logs.parquet"))
        return str(tmp_path)
    return add


def test_late_lines_join_their_hour_and_never_replace_newer_values(spark, logs, tmp_path):
    hours, states = str(tmp_path / "hours"), str(tmp_path / "states")
    root = logs(_line(3_600_000, down="x"), _line(3_600_000, down="x"), _line(7_300_000, host="", site="shop"), "no line")

    def run():
        return (_rows(traffic.stream_hourly_traffic_job(spark, root, hours).select(F.hour("hour"), "host", "hits", "up_bytes", "down_bytes")),
                _rows(traffic.subscriber_state_job(spark, root, states).select("last_ms", "host", "site_type", "apmac")))

    assert run() == run() == ([(1, "h", 2, 2, 0), (2, "", 1, 1, 2)], [(7_300_000, "h", "shop", "a")])
    logs(_line(3_700_000, host="late", site="old"), _line(3_500_000, host="z", apmac="", msisdn="2"))
    assert run() == ([(0, "z", 1, 1, 2), (1, "h", 2, 2, 0), (1, "late", 1, 1, 2), (2, "", 1, 1, 2)],
                     [(3_500_000, "z", "news", None), (7_300_000, "late", "shop", "a")])


def test_a_stopped_merge_gives_the_same_table_when_it_runs_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)

    def table():
        return tables.MergedTable(spark, str(tmp_path / "t"), spark.range(0).schema, lambda rows: (
            rows.groupBy("id").agg(F.sum("n").alias("n") if "n" in rows.columns else F.count("*").alias("n"))))

    runs = table()
    assert runs.rows().collect() == []
    for number in range(7):
        runs.add(spark.range(number + 1), number)
        if number in (3, 4):  # stopped after the write, so the batch comes again in another run
            runs = table()
            runs.add(spark.range(number + 1), number)
        assert _rows(runs.rows()) == [(i, number + 1 - i) for i in range(number + 1)]
    assert len(list((tmp_path / "t").iterdir())) < 10


def test_cube_counts_subscribers_anew_for_each_subtotal(spark):
    lines = spark.createDataFrame([(_line(0, "1", "a", ""),), (_line(0, "1", "b", ""),), (_line(90_000_000, "2", "a", ""),)], "line string")
    cube = {(str(r.day) if r.day else None, r.host, r.site_type): (r.hits, r.subscribers, r.bytes) for r in traffic.traffic_cube(lines).collect()}
    assert cube[None, None, None] == (3, 2, 9) and cube["1970-01-01", None, ""] == (2, 1, 6) and cube[None, "a", None] == (2, 2, 6)
    assert len(cube) == 2 * (3 + 2 + 2 + 1)
    assert traffic.traffic_cube(lines.limit(0)).collect() == []


TRACK = "id long, keeper_sn string, track_time string, x double, y double"


def test_first_response_comes_after_the_dispatch(spark):
    incidents = spark.createDataFrame([(1, 1000.0, 1000.0, _at(0)), (2, 9000.0, 9000.0, _at(0)), (3, 1000.0, 1000.0, None), (4, 0.0, 5.0, _at(0)),
                                       (5, 5000.0, 5000.0, _at(0.01))], "incident_id long, x double, y double, dispatch_time timestamp_ntz")
    tracks = spark.createDataFrame([
        (1, "before", "2024-03-01 07:59:59", 1000.0, 1000.0), (5, "tie", "2024-03-01 09:00:00", 1000.0, 1499.0),
        (4, "first", "2024-03-01 09:00:00", 1001.0, 1000.0), (4, "first", "2024-03-01 09:00:00", 1001.0, 1000.0),
        (2, "on the edge", "2024-03-01 08:10:00", 1500.0, 1000.0), (3, "no time", "2024-03-01 8:10:00", 1000.0, 1000.0),
        (6, "days later", "2024-03-09 08:00:02", 5100.0, 5000.0)], TRACK)
    assert _rows(response.incident_response(incidents, tracks)) == [
        (1, 4, "first", 3600), (2, None, None, None), (5, 6, "days later", 8 * 86_400 + 1)]


def test_first_response_does_not_sort_the_pairs(spark):
    incidents = spark.createDataFrame([(1, 1000.0, 1000.0, _at(0))], "incident_id long, x double, y double, dispatch_time timestamp_ntz")
    tracks = spark.createDataFrame([(1, "a", "2024-03-09 09:00:00", 1000.0, 1000.0), (1, "A", "2024-03-09 09:00:00", 1000.0, 1000.0)], TRACK)
    found = response.incident_response(incidents, tracks)
    assert "functions=[partial_min(time#" in found._jdf.queryExecution().executedPlan().toString()  # only a time is kept without a sort
    assert [r.keeper_sn for r in found.collect()] == ["A"]


def test_shifts_go_on_over_midnight_and_end_after_a_pause(spark):
    tracks = spark.createDataFrame([
        (1, "a", "2024-03-01 23:50:00", 10.0, 10.0), (2, "a", "2024-03-01 23:59:00", None, 10.0), (3, "a", "2024-03-02 00:20:00", 0.0, 1.0),
        (4, "a", "2024-03-02 00:50:00", 13.0, 14.0), (4, "a", "2024-03-02 00:50:00", 13.0, 14.0), (5, "a", "2024-03-02 01:20:01", 90.0, 90.0),
        (6, "b", "###", 1.0, 1.0), (7, "a", "2024-02-30 00:00:00", 1.0, 1.0)], TRACK)
    shifts = response.patrol_shifts(tracks).select("keeper_sn", F.date_format("start_time", "dd HH:mm"), F.date_format("end_time", "dd HH:mm"),
                                                   "points", "distance")
    assert _rows(shifts) == [("a", "01 23:50", "02 00:50", 4, 5.0), ("a", "02 01:20", "02 01:20", 1, 0.0)]


def test_hotspots_equal_those_of_all_pairs(spark):
    rnd = random.Random(3)
    places = [(rnd.uniform(1, 900), rnd.uniform(1, 900)) for _ in range(350)] + [(2000.0, 2000.0)] * 40 + [(2050.0, 2000.0), (3000.0, 1.0)]
    rows = [(i, x, y, _at(i) if i % 3 else None) for i, (x, y) in enumerate(places)]
    found = response.incident_hotspots(spark.createDataFrame(rows, "incident_id long, x double, y double, dispatch_time timestamp_ntz"))
    xy = np.array(places)
    far = np.hypot(*(xy[:, None] - xy).transpose(2, 0, 1))
    core, spot = (far <= 50).sum(1) > 2, {}
    for i in np.flatnonzero(core):
        if i not in spot:
            front = [i]
            while front:
                at = front.pop()
                if at not in spot:
                    spot[at] = i
                    front += np.flatnonzero(core & (far[at] <= 50)).tolist()
    for i in np.flatnonzero(~core):
        near = np.flatnonzero(core & (far[i] <= 50))
        if len(near):
            spot[i] = spot[near[far[i][near].argmin()]]
    want = {}
    for i, s in spot.items():
        want.setdefault(int(s), []).append(i)
    got = {r.hotspot: (r.incidents, round(r.x, 6)) for r in found.collect()}
    assert got == {s: (len(m), round(float(xy[m, 0].mean()), 6)) for s, m in want.items()}


VIEW = "box_id string, day string, channel string, start_s int, end_s int"


def test_slots_are_chosen_by_the_boxes_they_add(spark):
    rnd = random.Random(4)
    views = [(f"b{rnd.randrange(60)}", f"2024-03-0{rnd.randint(1, 3)}", rnd.choice("äbc"), s := rnd.randrange(0, 80_000), s + rnd.randrange(0, 9_000))
             for _ in range(400)]
    reach, left, want, total = {}, {v[0] for v in views}, [], 0
    for box, day, channel, s, e in views:
        if e - s > 60:
            for hour in range(s // 3600, e // 3600 + 1):
                reach.setdefault((day, hour, channel), set()).add(box)
    while len(want) < 20:
        slot = min(reach, key=lambda x: (-len(reach[x] & left), x[0], x[1], x[2].encode()))
        if not reach[slot] & left:
            break
        total += len(reach[slot] & left)
        want.append((len(want) + 1, *slot, len(reach[slot] & left), total))
        left -= reach[slot]
    assert _rows(viewers.plan_ad_slots(spark.createDataFrame(views, VIEW))) == want
    assert viewers.plan_ad_slots(spark.createDataFrame([], VIEW)).collect() == []


def test_flow_and_minutes_of_equal_and_overlapping_views(spark):
    views = spark.createDataFrame([
        ("1", "d", "a", 0, 100), ("1", "d", "a", 0, 100), ("1", "d", "b", 0, 100), ("1", "d", "b", 60, 200), ("1", "d", "a", 600, 600),
        ("2", "d", "a", 0, 10), ("2", "d", "b", 5, 10), ("2", "e", "a", 86_000, 100)], VIEW)
    assert _rows(viewers.audience_flow(views)) == [("d", "a", "b", 2, 2), ("d", "b", "a", 1, 1)]
    assert _rows(viewers.box_daily_minutes(views)) == [("1", "d", 5), ("2", "d", 1), ("2", "e", 7)]


def test_forecast_is_the_mean_of_earlier_days(spark):
    views = [(str(b), f"2024-03-0{d}", "a", 3600, 3700) for d, boxes in ((1, 3), (2, 1), (4, 5)) for b in range(boxes)]
    views += [("9", "2024-03-99", "a", 3600, 3700), ("9", "2024-03-01", "b", 90_000, 90_100)]  # no real day, no real hour
    found = viewers.forecast_audience(spark.createDataFrame(views, VIEW)).where("hour = 1").select(F.dayofmonth("day"), "forecast", "actual")
    assert _rows(found) == [(4, 2.0, 5), (5, 3.0, None)]
    assert viewers.forecast_audience(spark.createDataFrame([], VIEW)).collect() == []


TAG = "userid long, tagid int, usertype int, rank int, decay double"


def test_related_tags_count_users_with_every_tag(spark, monkeypatch):
    monkeypatch.setattr(interests, "BLOCK_TAGS", 7)
    monkeypatch.setattr(interests, "PART_USERS", 9)
    rnd = random.Random(5)
    held = {(1, t) for t in range(40)} | {(rnd.randrange(2, 40), rnd.randrange(40)) for _ in range(300)}
    tags = spark.createDataFrame([(u, t, 1, 1, 1.0) for u, t in held] + [(1, 77, 1, 0, 1.0), (1, 78, 1, 1, None)], TAG)
    users = {t: {u for u, x in held if x == t} for t in range(40)}
    want = []
    for t in range(40):
        near = sorted(((-len(users[t] & users[o]) / len(users[t] | users[o]), o) for o in range(40) if o != t))[:10]
        want += [(t, i + 1, o, len(users[t] & users[o]), -s) for i, (s, o) in enumerate(near)]
    assert _rows(interests.related_tags(tags)) == want
    assert interests.related_tags(tags.limit(0)).collect() == []


def test_segments_group_equal_and_similar_users(spark):
    scores = [(u, t, 5.0 + u % 3) for u in range(90) for t in ((u % 9) * 3, (u % 9) * 3 + 1)] + [(900, 0, 0.0)]
    found = {r.userid: r.segment for r in interests.user_segments(spark.createDataFrame(scores, "userid long, tagid int, score double")).collect()}
    assert len(found) == 90 and set(found.values()) == set(range(1, 9))
    assert all(found[u] == found[u % 9] for u in found)
    one = spark.createDataFrame([(1, 1, 2.0), (2, 1, 3.0)], "userid long, tagid int, score double")
    assert _rows(interests.user_segments(one)) == [(1, 1), (2, 1)] and interests.user_segments(one.limit(0)).collect() == []


def test_segments_of_users_with_very_many_tags(spark):
    scores = spark.range(30_000).select((F.col("id") % 3_000).alias("userid"), F.col("id").cast("int").alias("tagid"), F.lit(1.0).alias("score"))
    common = spark.range(3_000).select("id", (-1 - F.col("id") % 8).cast("int"), F.lit(90.0))  # one of eight tags is most of a user's interest
    found = {r.userid: r.segment for r in interests.user_segments(scores.union(common)).collect()}
    assert len(found) == 3_000 and set(found.values()) == set(range(1, 9))


def test_drift_tells_null_from_empty_text(spark):
    row = "id long, v double, t string"
    source = spark.createDataFrame([(1, 1.0, None), (2, 1.0, "a"), (3, 2.0, "A"), (4, None, None), (6, 1.0, "x")], row)
    target = spark.createDataFrame([(1, 1.0, ""), (2, 1.0, "a"), (3, 1.0, "a"), (5, 1.0, "a"), (7, None, None)], row)
    log = spark.createDataFrame([(11, 3, 2), (12, 5, 0), (13, 6, 0), (14, 2, 0)], "id long, table_id long, opertation_type int")
    state = spark.createDataFrame([(1, 10, 1, 0, _at(0))], "id int, max_id long, is_exe int, signal int, record_time timestamp_ntz")
    assert _rows(sync.sync_drift(source, target, log, state)) == [
        (1, "stale", ["t"], False), (3, "stale", ["v", "t"], True), (4, "missing", [], False), (5, "extra", [], True),
        (6, "missing", [], False), (7, "extra", [], False)]


def test_restored_records_keep_values_and_families_apart(spark):
    kind = "d double, t timestamp_ntz, s string"
    rows = spark.createDataFrame([(1, 0.1 + 0.2, dt.datetime(2024, 1, 1, 0, 0, 0, 5), "", _at(0)), (2, None, None, None, _at(0))], "k long, " + kind + ", at timestamp_ntz")
    cells = keyed.to_cells(rows, "k", ["d", "t", "s"], "one", "at").union(keyed.to_cells(rows, "k", ["s"], "two", "at")).union(
        spark.createDataFrame([(1, "one", "d", "old", _at(-1)), (3, "three", "d", "1", _at(0))], "k long, f string, q string, v string, at timestamp_ntz"))
    found = {r.k: r for r in keyed.restore_records(cells, "k", {"one": kind, "two": kind}).collect()}
    assert tuple(found[1].one) == (0.1 + 0.2, dt.datetime(2024, 1, 1, 0, 0, 0, 5), "") and tuple(found[1].two) == (None, None, "")
    assert sorted(found) == [1, 3] and found[3].one is None
