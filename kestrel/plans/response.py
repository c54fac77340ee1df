"""Patrols and incidents in time and place: first responses, patrol shifts and incident hotspots.

Scale notes. A first response is looked for within some hours of the dispatch
first, by cell and span of time; only incidents without one are compared with
all later points. Of all pairs only the first time of each incident is kept, and
the points of that time are looked up afterwards. Shifts are built per device
and day and then joined over midnight, so a device with very many points is no
single group. Incidents of one small cell are all near each other, which needs
no pairs to know.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.geometry import cell_of, point_distance
from kestrel.operators.components import connected_components
from kestrel.plans.patrol import RADIUS, clean_incidents
from kestrel.session import read_table, saved, spread

#: Seconds after the dispatch that are searched first.
SOON = 6 * 3600
#: Longest pause within a shift, in seconds.
PAUSE = 30 * 60
#: Incidents at most this many metres apart are near each other; a core incident has ``CROWD`` near it, itself included.
NEAR = 50.0
CROWD = 3

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def device_time(text: Column) -> Column:
    """The time of a device clock; null unless it is a real one, written exactly as yyyy-MM-dd HH:mm:ss."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz"))


def timed_points(tracks: DataFrame) -> DataFrame:
    """Points with a real device time; a coordinate that is null or 0 makes both null."""
    placed = (F.col("x") != 0) & (F.col("y") != 0)
    return spread(tracks.select("id", "keeper_sn", device_time(F.col("track_time")).alias("time"),
                                *(F.when(placed, F.col(c)).alias(c) for c in "xy")).where(F.col("time").isNotNull()))


def _seconds(time: Column) -> Column:
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), time)


def incident_response(incidents: DataFrame, tracks: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Per dispatched incident, the first point strictly within ``radius`` from its dispatch on, and the wait for it.

    A point of the same time with a lower id goes first. Incidents without an
    answer have nulls.
    """
    valid = clean_incidents(incidents).where(F.col("dispatch_time").isNotNull())
    points = timed_points(tracks).where(F.col("x").isNotNull()).select(
        "id", "keeper_sn", "time", F.col("x").alias("px"), F.col("y").alias("py"),
        cell_of(F.col("x"), radius).alias("cx"), cell_of(F.col("y"), radius).alias("cy"))
    around = [F.explode(F.sequence(cell_of(F.col(c), radius) - 1, cell_of(F.col(c), radius) + 1)).alias(f"c{c}") for c in "xy"]
    cells = valid.select("*", around[0]).select("*", around[1])

    near = (point_distance(F.col("x"), F.col("y"), F.col("px"), F.col("py")) < radius) & (F.col("time") >= F.col("dispatch_time"))

    def first(pairs: DataFrame) -> DataFrame:
        """Time of the first answer; a time alone is kept in place, while other columns with it would have all pairs sorted."""
        return pairs.where(near).groupBy("incident_id").agg(F.min("time").alias("time"))

    places = points.drop("id", "keeper_sn")
    span = F.floor(_seconds(F.col("dispatch_time")) / SOON)
    soon = saved(first(places.withColumn("span", F.floor(_seconds(F.col("time")) / SOON)).join(
        cells.select("*", F.explode(F.array(span, span + 1)).alias("span")), ["cx", "cy", "span"]).where(
        _seconds(F.col("time")) < _seconds(F.col("dispatch_time")) + SOON)), "soon")
    late = first(places.join(cells.join(soon, "incident_id", "left_anti"), ["cx", "cy"]))
    answers = (points.join(cells.join(soon.union(late), "incident_id"), ["cx", "cy", "time"]).where(near)
               .groupBy("incident_id").agg(F.min(F.struct("time", "id", "keeper_sn")).alias("answer")))
    return valid.select("incident_id", "dispatch_time").join(answers, "incident_id", "left").select(
        "incident_id", F.col("answer.id").alias("track_id"), F.col("answer.keeper_sn").alias("keeper_sn"),
        F.timestamp_diff("SECOND", F.col("dispatch_time"), F.col("answer.time")).alias("wait_s"))


def patrol_shifts(tracks: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Shifts of every device: times of the first and last point, number of points, and metres between them.

    A shift ends where more than ``pause`` seconds pass before the next point.
    Points without a place count, but the distance skips them.
    """
    def travelled(before: Column, at: Column) -> Column:
        return F.coalesce(point_distance(before["x"], before["y"], at["x"], at["y"]), F.lit(0.0))

    def with_shifts(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Number the shifts of rows in the order of ``start``; a row begins one if it starts too long after the end before it."""
        order = Window.partitionBy(*keys).orderBy(start, "id")
        before = F.lag(end).over(order)
        begins = before.isNull() | (F.timestamp_diff("SECOND", before, F.col(start)) > pause)
        return rows.withColumn("shift", F.sum(begins.cast("long")).over(order))

    day = ["keeper_sn", "day"]
    place = F.when(F.col("x").isNotNull(), F.struct("x", "y"))
    points = timed_points(tracks).withColumn("day", F.to_date("time"))
    order = Window.partitionBy(*day).orderBy("time", "id")
    once = points.withColumn("copy", F.lag("id").over(order) == F.col("id")).where(~F.coalesce("copy", F.lit(False)))
    within = Window.partitionBy(*day, "shift").orderBy("time", "id")
    last = F.last("place", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    parts = (with_shifts(once.select(*day, "time", "id", place.alias("place")), day, "time", "time")
             .withColumn("metres", travelled(last, F.col("place"))).groupBy(*day, "shift").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.min("id").alias("id"), F.count("*").alias("points"),
        F.sum("metres").alias("metres"),
        F.min(F.when(F.col("place").isNotNull(), F.struct("time", "id", "place")))["place"].alias("first"),
        F.max(F.when(F.col("place").isNotNull(), F.struct("time", "id", "place")))["place"].alias("last")))
    # The same again for the parts of each device, one or a few for each day.
    joined = Window.partitionBy("keeper_sn", "shift").orderBy("start_time", "id")
    last = F.last("last", ignorenulls=True).over(joined.rowsBetween(Window.unboundedPreceding, -1))
    return (with_shifts(parts.drop("shift"), ["keeper_sn"], "start_time", "end_time")
            .withColumn("between", travelled(last, F.col("first"))).groupBy("keeper_sn", "shift").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("points").alias("points"),
        F.sum(F.col("metres") + F.col("between")).alias("distance")).drop("shift"))


def incident_hotspots(incidents: DataFrame, near: float = NEAR, crowd: int = CROWD) -> DataFrame:
    """Places where incidents crowd together, with their number, centre and times.

    A core incident has at least ``crowd`` incidents at most ``near`` metres away,
    itself included. Chains of near core incidents form a hotspot, named after the
    lowest id among them; other incidents join that of their nearest core incident.
    """
    side = near / math.sqrt(2)  # all incidents of a cell are near each other
    places = saved(clean_incidents(incidents).groupBy("x", "y").agg(
        F.min("incident_id").alias("id"), F.count("*").alias("n"), F.min("dispatch_time").alias("first"), F.max("dispatch_time").alias("last"))
        .withColumn("cx", cell_of(F.col("x"), side)).withColumn("cy", cell_of(F.col("y"), side)), "places")
    crowded = places.groupBy("cx", "cy").agg(F.sum("n").alias("total")).where(F.col("total") >= crowd).select("cx", "cy")

    def neighbours(left: DataFrame, right: DataFrame) -> DataFrame:
        """Near pairs; the columns of the left side begin with ``l_``."""
        around = left.select(*(F.col(c).alias(f"l_{c}") for c in left.columns))
        for c in ("cx", "cy"):
            around = around.withColumn(c, F.explode(F.sequence(F.col(f"l_{c}") - 2, F.col(f"l_{c}") + 2)))
        distance = point_distance(F.col("l_x"), F.col("l_y"), F.col("x"), F.col("y"))
        return around.join(right, ["cx", "cy"]).withColumn("distance", distance).where(F.col("distance") <= near)

    sparse = places.join(crowded, ["cx", "cy"], "left_anti").select("id", "x", "y", "cx", "cy")
    busy = neighbours(sparse, places).groupBy(F.col("l_id").alias("id")).agg(F.sum("n").alias("total")).where(F.col("total") >= crowd)
    core = saved(places.join(crowded, ["cx", "cy"], "left_semi").unionByName(places.join(busy, "id", "left_semi")), "core")
    heads = core.groupBy("cx", "cy").agg(F.min("id").alias("head"))
    headed = core.select("id", "x", "y", "cx", "cy").join(heads, ["cx", "cy"])
    across = neighbours(headed, headed).where("l_head < head").select(F.col("l_head").alias("a"), F.col("head").alias("b")).distinct()
    spots = connected_components(across)
    named = saved(headed.join(spots.withColumnRenamed("node", "head"), "head", "left").select(
        "id", "x", "y", "cx", "cy", F.coalesce("component", "head").alias("hotspot")), "hotspots")

    others = places.join(core.select("id"), "id", "left_anti").select("id", "x", "y", "cx", "cy")
    nearest = neighbours(others, named).groupBy(F.col("l_id").alias("id")).agg(F.min(F.struct("distance", "id", "hotspot"))["hotspot"].alias("hotspot"))
    members = places.join(named.select("id", "hotspot").union(nearest), "id")
    return members.groupBy("hotspot").agg(
        F.sum("n").alias("incidents"), *((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in "xy"),
        F.min("first").alias("first_dispatch"), F.max("last").alias("last_dispatch"))


# ---------------------------------------------------------------- table jobs

def incident_response_job(spark: SparkSession, root: str) -> DataFrame:
    """First patrol device near each incident after its dispatch."""
    return incident_response(read_table(spark, root, "incidents"), read_table(spark, root, "patrol_tracks"))


def patrol_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of every patrol device."""
    return patrol_shifts(read_table(spark, root, "patrol_tracks"))


def incident_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    """Places where more than two incidents lie within 50 metres."""
    return incident_hotspots(read_table(spark, root, "incidents"))


# ---------------------------------------------------------------- reference SQL

_TIMED = """
WITH p AS (SELECT DISTINCT id, keeper_sn, x, y, TRY_CAST(track_time AS TIMESTAMP) AS time FROM patrol_tracks
           WHERE regexp_full_match(track_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND TRY_CAST(track_time AS TIMESTAMP) IS NOT NULL)"""

INCIDENT_RESPONSE_SQL = _TIMED + """,
i AS (SELECT * FROM incidents WHERE x <> 0 AND y <> 0 AND dispatch_time IS NOT NULL),
a AS (SELECT incident_id, min({'time': p.time, 'id': p.id, 'keeper_sn': p.keeper_sn}) AS a FROM i JOIN p
      ON p.x <> 0 AND p.y <> 0 AND p.x BETWEEN i.x - 500 AND i.x + 500 AND p.time >= dispatch_time
      AND sqrt((p.x - i.x) * (p.x - i.x) + (p.y - i.y) * (p.y - i.y)) < 500 GROUP BY incident_id)
SELECT i.incident_id, a.id AS track_id, a.keeper_sn AS keeper_sn,
       CAST(floor(epoch(a.time) - epoch(dispatch_time)) AS BIGINT) AS wait_s
FROM i LEFT JOIN a ON a.incident_id = i.incident_id"""

PATROL_SHIFTS_SQL = _TIMED + """,
g AS (SELECT *, lag(time) OVER w AS before FROM p WINDOW w AS (PARTITION BY keeper_sn ORDER BY time, id)),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch(time) - epoch(before) > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY keeper_sn ORDER BY time, id) AS shift FROM g),
d AS (SELECT keeper_sn, shift, sum(sqrt((x - px) * (x - px) + (y - py) * (y - py))) AS metres FROM (
        SELECT *, lag(x) OVER v AS px, lag(y) OVER v AS py FROM s WHERE x <> 0 AND y <> 0
        WINDOW v AS (PARTITION BY keeper_sn, shift ORDER BY time, id)) GROUP BY ALL)
SELECT s.keeper_sn, min(time) AS start_time, max(time) AS end_time, count(*) AS points, coalesce(any_value(metres), 0) AS distance
FROM s LEFT JOIN d ON d.keeper_sn = s.keeper_sn AND d.shift = s.shift GROUP BY s.keeper_sn, s.shift"""

INCIDENT_HOTSPOTS_SQL = """
WITH RECURSIVE i AS (SELECT * FROM incidents WHERE x <> 0 AND y <> 0),
near AS (SELECT a.incident_id AS a, b.incident_id AS b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
         FROM i a JOIN i b ON b.x BETWEEN a.x - 51 AND a.x + 51
         AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 50),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) > 2),
links AS (SELECT a, b FROM near WHERE a IN (SELECT id FROM core) AND b IN (SELECT id FROM core)),
reach AS (SELECT id, id AS other FROM core UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other),
named AS (SELECT id, min(other) AS hotspot FROM reach GROUP BY id),
members AS (SELECT * FROM named UNION ALL
            SELECT a, arg_min(hotspot, {'d': d, 'id': b}) FROM near JOIN named ON named.id = b
            WHERE a NOT IN (SELECT id FROM core) GROUP BY a)
SELECT hotspot, count(*) AS incidents, avg(x) AS x, avg(y) AS y, min(dispatch_time) AS first_dispatch, max(dispatch_time) AS last_dispatch
FROM members JOIN i ON i.incident_id = members.id GROUP BY hotspot"""
