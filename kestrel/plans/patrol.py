"""Road patrol coverage: which roads patrols cover too thinly.

Inputs are road vertices (a fixed reference table), patrol track points and
dispatched incidents. The plan:

1. Clean each input: coordinates that are null or exactly 0 are missing;
   repeated rows (same key) count once.
2. Build road segments from consecutive vertices in ``seq`` order.
3. Pair segments with nearby points and incidents with a grid equi-join
   (``kestrel.operators.spatial``); Spark broadcasts the segment side while
   it is below its threshold.
4. Aggregate the pairs once per (segment, piece of 20 m) for the whole day,
   the morning and the afternoon, then per segment and per road.

A segment is blind when it has fewer than 20 points within 50 m and fewer
than 60% of its pieces are covered by two or more points. A road is blind
when fewer than 60% of its segments are not blind.

Scale notes: the point table is read once per plan; duplicate points are
removed on the pairs by an aggregation keyed by (segment, piece, point),
which spreads a hot device over all its points instead of one group.
"""

from __future__ import annotations

import argparse
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.relational import drop_sentinels
from kestrel.operators.spatial import corridor_pairs, radius_join, radius_pairs, segment_cells
from kestrel.session import get_session, read_table, spread

WIDTH = 50.0
PIECE = 20.0
MIN_POINTS = 20
MIN_DENSITY = 0.6
MIN_OPEN_SHARE = 0.6
RADIUS = 500.0
CELL = 100.0
MORNING = (6, 12)
AFTERNOON = (13, 20)
TRACK_TIME_SENTINELS = ["", "###", "\\N"]


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def clean_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices with usable coordinates, one row per ``vertex_id``."""
    return (vertices.where(_present(F.col("x")) & _present(F.col("y")))
            .dropDuplicates(["vertex_id"]))


def clean_points(tracks: DataFrame) -> DataFrame:
    """Track points with usable coordinates (``id, x, y, insert_time``).

    Repeated ids are not removed here: copies are identical, so the
    aggregations downstream count distinct ids instead of paying a shuffle
    of the whole point table.
    """
    return spread(tracks.where(_present(F.col("x")) & _present(F.col("y")))
                  .select("id", "x", "y", "insert_time"))


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with usable coordinates (``incident_id, x, y, dispatch_time``)."""
    return (incidents.where(_present(F.col("x")) & _present(F.col("y")))
            .select("incident_id", "x", "y", "dispatch_time"))


def quarantine_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks with sentinels turned into nulls and a status 'ok' or 'bad'.

    A coordinate of 0 and a ``track_time`` of '', '###' or '\\N' are missing; a
    row is 'ok' when x, y, track_time and insert_time are all present.
    """
    cleaned = drop_sentinels(tracks, {"x": [0], "y": [0], "track_time": TRACK_TIME_SENTINELS})
    ok = (F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("track_time").isNotNull()
          & F.col("insert_time").isNotNull())
    return cleaned.withColumn("status", F.when(ok, "ok").otherwise("bad"))


def road_segments(vertices: DataFrame) -> DataFrame:
    """Segments between consecutive valid vertices of each road.

    Vertices are ordered by ``seq`` then ``vertex_id``. ``segment`` is the id of the
    segment's first vertex, and ``seg`` that vertex's ``seq``, which other segments of
    the road may share. Zero-length segments are kept.
    """
    w = Window.partitionBy("road_id").orderBy("seq", "vertex_id")
    nxt = clean_vertices(vertices).select(
        "vertex_id", "road_id", "seq", F.col("x").alias("x1"), F.col("y").alias("y1"),
        F.lead("x").over(w).alias("x2"), F.lead("y").over(w).alias("y2"))
    return (nxt.where(F.col("x2").isNotNull())
            .select(F.col("vertex_id").alias("segment"), "road_id", F.col("seq").alias("seg"), "x1", "y1", "x2", "y2",
                    F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")).alias("length")))


def day_part(hour: Column) -> Column:
    """'morning' for hours 6-12, 'afternoon' for 13-20, else null."""
    return (F.when(hour.between(*MORNING), F.lit("morning"))
            .when(hour.between(*AFTERNOON), F.lit("afternoon")))


def track_day_parts(tracks: DataFrame) -> DataFrame:
    """One row per distinct valid point with an arrival time: id, hour, day_part."""
    pts = clean_points(tracks).where(F.col("insert_time").isNotNull())
    return (pts.select("id", F.hour("insert_time").alias("hour")).dropDuplicates(["id"])
            .withColumn("day_part", day_part(F.col("hour"))))


def segment_point_pairs(segments: DataFrame, tracks: DataFrame, width: float = WIDTH,
                        cell: float = CELL, cells: DataFrame | None = None) -> DataFrame:
    """(segment, point) pairs within ``width``, with projection and day part."""
    pts = clean_points(tracks).withColumn("part", day_part(F.hour("insert_time")))
    return corridor_pairs(segments, pts, width, cell, point_cols=["id", "part"], cells=cells)


def _scope_cond(scope: str) -> Column:
    return F.lit(True) if scope == "all" else (F.col("part") == scope)


def segment_coverage(segments: DataFrame, tracks: DataFrame, width: float = WIDTH,
                     piece: float = PIECE, scopes: tuple[str, ...] = ("all",),
                     cell: float = CELL, cells: DataFrame | None = None) -> DataFrame:
    """Per segment and scope ('all', 'morning', 'afternoon'): points, covered, density.

    ``points_<scope>`` counts distinct points at most ``width`` away;
    ``covered_<scope>`` counts pieces of ``piece`` metres holding two or more
    distinct points that project strictly inside the segment and lie under
    ``width`` away; ``density_<scope>`` = covered / (length / piece + 1).
    Segments without any point get zeros.
    """
    pairs = segment_point_pairs(segments, tracks, width, cell, cells)
    inside = (F.col("t") > 0) & (F.col("t") < 1) & (F.col("dist") < F.lit(width))
    pairs = pairs.withColumn(
        "piece", F.when(inside, F.floor(F.col("t") * F.col("length") / F.lit(piece))).cast("long"))
    # Copies of a point give identical pairs; this aggregation keeps one. The
    # day part depends on the point alone, so it is a grouping key too.
    distinct_pairs = pairs.select("segment", "piece", "id", "part").distinct()
    per_piece = distinct_pairs.groupBy("segment", "piece").agg(
        *[F.count_if(_scope_cond(s)).alias(f"n_{s}") for s in scopes])
    per_seg = per_piece.groupBy("segment").agg(
        *[F.sum(f"n_{s}").alias(f"points_{s}") for s in scopes],
        *[F.count_if(F.col("piece").isNotNull() & (F.col(f"n_{s}") >= 2)).alias(f"covered_{s}")
          for s in scopes])
    out = segments.select("segment", "road_id", "seg", "length").join(per_seg, "segment", "left")
    cols = [F.col("segment"), F.col("road_id"), F.col("seg"), F.col("length")]
    for s in scopes:
        pts = F.coalesce(F.col(f"points_{s}"), F.lit(0)).cast("long")
        cov = F.coalesce(F.col(f"covered_{s}"), F.lit(0)).cast("long")
        cols += [pts.alias(f"points_{s}"), cov.alias(f"covered_{s}"),
                 (cov / (F.col("length") / F.lit(piece) + 1)).alias(f"density_{s}")]
    return out.select(*cols)


def segment_incident_counts(segments: DataFrame, incidents: DataFrame, width: float = WIDTH,
                            scopes: tuple[str, ...] = ("all",), cell: float = CELL,
                            cells: DataFrame | None = None) -> DataFrame:
    """Per segment and scope: distinct incidents at most ``width`` away (0 when none)."""
    inc = (clean_incidents(incidents).withColumnRenamed("incident_id", "id")
           .withColumn("part", day_part(F.hour("dispatch_time"))))
    pairs = corridor_pairs(segments, inc, width, cell, point_cols=["id", "part"], cells=cells)
    # Incident ids are unique and each lies in one grid cell, so every
    # (segment, incident) pair occurs once and a plain count is distinct.
    per_seg = pairs.groupBy("segment").agg(
        *[F.count_if(_scope_cond(s)).alias(f"inc_{s}") for s in scopes])
    out = segments.select("segment", "road_id", "seg").join(per_seg, "segment", "left")
    return out.select("segment", "road_id", "seg", *[F.coalesce(F.col(f"inc_{s}"), F.lit(0)).cast("long")
                                          .alias(f"inc_{s}") for s in scopes])


def _blind_segment(scope: str) -> Column:
    return (F.col(f"points_{scope}") < MIN_POINTS) & (F.col(f"density_{scope}") < MIN_DENSITY)


def road_blindness(coverage: DataFrame, scopes: tuple[str, ...] = ("all",)) -> DataFrame:
    """Per road: segment count and, per scope, blind segments and the road's blind flag."""
    agg = coverage.groupBy("road_id").agg(
        F.count(F.lit(1)).alias("segments"),
        *[F.count_if(_blind_segment(s)).alias(f"blind_segments_{s}") for s in scopes])
    cols = [F.col("road_id"), F.col("segments")]
    for s in scopes:
        share = (F.col("segments") - F.col(f"blind_segments_{s}")) / F.col("segments")
        cols += [F.col(f"blind_segments_{s}"), (share < MIN_OPEN_SHARE).alias(f"blind_{s}")]
    return agg.select(*cols)


def road_incidents(counts: DataFrame, scopes: tuple[str, ...] = ("all",)) -> DataFrame:
    """Per road: the sum over its segments of nearby incidents, per scope."""
    return counts.groupBy("road_id").agg(
        *[F.sum(f"inc_{s}").cast("long").alias(f"incidents_{s}") for s in scopes])


SCOPES = ("all", "morning", "afternoon")


def road_report(vertices: DataFrame, tracks: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per road with a segment: blindness and incident counts for the day and both parts."""
    segs = road_segments(vertices)
    # One broadcast of the segment cells serves both joins.
    cells = segment_cells(segs, WIDTH, CELL)
    blind = road_blindness(segment_coverage(segs, tracks, scopes=SCOPES, cells=cells), SCOPES)
    inc = road_incidents(segment_incident_counts(segs, incidents, scopes=SCOPES, cells=cells), SCOPES)
    report = blind.join(inc, "road_id", "left")
    return report.select(
        "road_id", "segments", "blind_segments_all", "blind_all",
        "blind_morning", "blind_afternoon",
        *[F.coalesce(F.col(f"incidents_{s}"), F.lit(0)).alias(f"incidents_{s}") for s in SCOPES])


def road_coverage_trend(vertices: DataFrame, tracks: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per road and dispatch day: blindness by that day's points, nearby incidents of that day, and what changed.

    All days come from one pass over points and incidents. A segment without
    points on a day is blind, so only the others are counted. ``change`` compares
    with the latest earlier day: 'closed' if the road is no longer blind, 'opened'
    if it has become so.
    """
    segs = road_segments(vertices)
    cells = segment_cells(segs, WIDTH, CELL)
    dispatched = clean_incidents(incidents).where(F.col("dispatch_time").isNotNull()).select(
        F.col("incident_id").alias("id"), "x", "y", F.to_date("dispatch_time").alias("day"))
    days = [row.day for row in dispatched.select("day").distinct().orderBy("day").collect()]  # one value for each calendar day
    points = clean_points(tracks).withColumn("day", F.to_date("insert_time")).where(F.col("day").isNotNull())
    pairs = corridor_pairs(segs, points, WIDTH, CELL, point_cols=["id", "day"], cells=cells)
    inside = (F.col("t") > 0) & (F.col("t") < 1) & (F.col("dist") < WIDTH)
    per_piece = (pairs.select("road_id", "segment", "length", "day", "id",
                              F.when(inside, F.floor(F.col("t") * F.col("length") / PIECE)).alias("piece")).distinct()
                 .groupBy("road_id", "segment", "length", "day", "piece").agg(F.count("*").alias("n")))
    per_segment = per_piece.groupBy("road_id", "segment", "length", "day").agg(
        F.sum("n").alias("points_all"), F.count_if(F.col("piece").isNotNull() & (F.col("n") >= 2)).alias("covered"))
    seen = (per_segment.withColumn("density_all", F.col("covered") / (F.col("length") / PIECE + 1)).where(~_blind_segment("all"))
            .groupBy("road_id", "day").agg(F.count("*").alias("seen")))
    near = corridor_pairs(segs, dispatched, WIDTH, CELL, point_cols=["id", "day"], cells=cells).groupBy("road_id", "day").agg(
        F.count("*").alias("incidents"))
    roads = segs.groupBy("road_id").agg(F.count("*").alias("segments")).select(
        "*", F.explode(F.lit(days).cast("array<date>")).alias("day"))
    counted = roads.join(seen, ["road_id", "day"], "left").join(near, ["road_id", "day"], "left").na.fill(0, ["seen", "incidents"])
    blind = counted.withColumn("blind", F.col("seen") / F.col("segments") < MIN_OPEN_SHARE)
    before = F.lag("blind").over(Window.partitionBy("road_id").orderBy("day"))
    change = F.when(before & ~F.col("blind"), "closed").when(~before & F.col("blind"), "opened")
    return blind.select("road_id", "day", "segments", (F.col("segments") - F.col("seen")).alias("blind_segments"), "blind", "incidents",
                        change.alias("change"))


def _temporal(report: DataFrame) -> Column:
    return ((~F.col("blind_morning")) & (F.col("incidents_morning") == 0)
            & F.col("blind_afternoon") & (F.col("incidents_afternoon") >= 1))


def classify_roads(vertices: DataFrame, tracks: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every road with a valid vertex and its labels: spatial, incident, temporal."""
    report = road_report(vertices, tracks, incidents)
    labels = F.array_compact(F.array(
        F.when(F.col("blind_all"), F.lit("spatial")),
        F.when(F.col("blind_all") & (F.col("incidents_all") > 2), F.lit("incident")),
        F.when(_temporal(report), F.lit("temporal"))))
    roads = clean_vertices(vertices).select("road_id").distinct()
    labelled = report.select("road_id", labels.alias("labels"))
    return (roads.join(labelled, "road_id", "left")
            .select("road_id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))


# ---------------------------------------------------------------- table jobs

def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "road_vertices"), read_table(spark, root, "patrol_tracks"),
            read_table(spark, root, "incidents"))


def clean_tracks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every track row with sentinels nulled and its ok/bad status."""
    return quarantine_tracks(read_table(spark, root, "patrol_tracks")).select(
        "id", "status", "x", "y", "track_time")


def road_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Segments of every road."""
    return road_segments(read_table(spark, root, "road_vertices")).drop("segment")


def radius_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Per valid incident, the track points strictly within 500 m."""
    _, tracks, incidents = _inputs(spark, root)
    return radius_join(clean_incidents(incidents), clean_points(tracks), RADIUS)


def radius_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Flat (incident, track point, distance) pairs strictly within 500 m, repeats removed.

    The unnested form of ``radius_join``: no row has to hold all points of one
    incident, so a crowded incident does not make one oversized row. Repeats are
    removed before the join: the pairs go to the output without a shuffle.
    """
    _, tracks, incidents = _inputs(spark, root)
    once = [df.select(key, "x", "y").distinct() for df, key in ((clean_incidents(incidents), "incident_id"), (clean_points(tracks), "id"))]
    return radius_pairs(*once, RADIUS).select("incident_id", F.col("id").alias("track_id"), "dist")


def corridor_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Per road with a valid vertex, the track points at most 50 m from its segments."""
    vertices, tracks, _ = _inputs(spark, root)
    pairs = corridor_pairs(road_segments(vertices), clean_points(tracks), WIDTH, CELL)
    lists = pairs.groupBy("road_id").agg(F.array_sort(F.collect_set("id")).alias("track_ids"))
    roads = clean_vertices(vertices).select("road_id").distinct()
    return (roads.join(lists, "road_id", "left")
            .select("road_id", F.coalesce("track_ids", F.array().cast("array<bigint>"))
                    .alias("track_ids")))


def segment_point_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Points within 50 m of each segment."""
    vertices, tracks, _ = _inputs(spark, root)
    cov = segment_coverage(road_segments(vertices), tracks)
    return cov.select("road_id", "seg", F.col("points_all").alias("points"))


def segment_density_job(spark: SparkSession, root: str) -> DataFrame:
    """Covered 20 m pieces and density of each segment."""
    vertices, tracks, _ = _inputs(spark, root)
    cov = segment_coverage(road_segments(vertices), tracks)
    return cov.select("road_id", "seg", F.col("covered_all").alias("covered"),
                      F.col("density_all").alias("density"))


def road_incident_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per road, incidents within 50 m summed over its segments."""
    vertices, _, incidents = _inputs(spark, root)
    counts = segment_incident_counts(road_segments(vertices), incidents)
    return road_incidents(counts).select("road_id", F.col("incidents_all").alias("incidents"))


def track_day_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Hour and day part of each valid track point."""
    return track_day_parts(read_table(spark, root, "patrol_tracks"))


def spatial_blind_roads_job(spark: SparkSession, root: str) -> DataFrame:
    """Per road: segments, blind segments and whether the road is blind."""
    vertices, tracks, _ = _inputs(spark, root)
    blind = road_blindness(segment_coverage(road_segments(vertices), tracks))
    return blind.select("road_id", "segments", F.col("blind_segments_all").alias("blind_segments"),
                        F.col("blind_all").alias("blind"))


def incident_blind_roads_job(spark: SparkSession, root: str) -> DataFrame:
    """Blind roads with more than two nearby incidents."""
    vertices, tracks, incidents = _inputs(spark, root)
    segs = road_segments(vertices)
    blind = road_blindness(segment_coverage(segs, tracks))
    inc = road_incidents(segment_incident_counts(segs, incidents))
    return (blind.join(inc, "road_id").where(F.col("blind_all") & (F.col("incidents_all") > 2))
            .select("road_id", F.col("incidents_all").alias("incidents")))


def temporal_blind_roads_job(spark: SparkSession, root: str) -> DataFrame:
    """Roads covered and quiet in the morning but blind with incidents in the afternoon."""
    report = road_report(*_inputs(spark, root))
    return report.where(_temporal(report)).select("road_id")


def road_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per road with a segment: the counts and flags behind each blind-spot label."""
    return road_report(*_inputs(spark, root))


def road_coverage_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Per road and day: blindness, nearby incidents and what changed."""
    return road_coverage_trend(*_inputs(spark, root))


def classify_roads_job(spark: SparkSession, root: str) -> DataFrame:
    """Every road with its blind-spot labels."""
    return classify_roads(*_inputs(spark, root))


# ---------------------------------------------------------------- entry point

def read_layout(spark: SparkSession, path: str, fmt: str, sep: str,
                fields: dict[str, tuple[int, str]]) -> DataFrame:
    """Read a table either as Parquet or as delimited text by field position.

    ``fields`` maps a column name to (0-based position, Spark type). Text
    rows with too few fields are dropped; values that do not cast are null.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select(*fields)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    raw = spark.read.text(path)
    need = max(pos for pos, _ in fields.values()) + 1
    return raw.where(F.size(parts) >= need).select(
        *[parts[pos].try_cast(typ).alias(name) for name, (pos, typ) in fields.items()])


VERTEX_FIELDS = {"vertex_id": (0, "bigint"), "road_id": (1, "bigint"), "seq": (3, "int"),
                 "x": (4, "double"), "y": (5, "double")}
TRACK_FIELDS = {"id": (0, "bigint"), "x": (4, "double"), "y": (5, "double"),
                "insert_time": (7, "timestamp_ntz")}
INCIDENT_FIELDS = {"incident_id": (0, "bigint"), "x": (3, "double"), "y": (4, "double"),
                   "dispatch_time": (5, "timestamp_ntz")}


def main(argv: list[str] | None = None) -> None:
    """Run a coverage job: ``python -m kestrel.plans.patrol JOB --vertices .. --tracks .. ...``.

    Jobs: ``classify`` writes one labelled row per road; ``radius`` writes the
    track points near each incident; ``clean`` writes ok tracks to
    ``--output`` and bad ones to ``--quarantine``. Inputs are Parquet tables
    or, with ``--format text``, delimited files read by field position.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["classify", "radius", "clean"])
    parser.add_argument("--vertices")
    parser.add_argument("--tracks", required=True)
    parser.add_argument("--incidents")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--sep", default="\u0001")
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine")
    args = parser.parse_args(argv)
    spark = get_session("patrol")

    def load(path, fields):
        return read_layout(spark, path, args.format, args.sep, fields)

    if args.job == "clean":
        tracks = quarantine_tracks(spark.read.parquet(args.tracks))
        tracks.where(F.col("status") == "ok").write.mode("overwrite").parquet(args.output)
        if args.quarantine:
            tracks.where(F.col("status") == "bad").write.mode("overwrite").parquet(args.quarantine)
        return
    tracks = load(args.tracks, TRACK_FIELDS)
    incidents = load(args.incidents, INCIDENT_FIELDS)
    if args.job == "radius":
        out = radius_join(clean_incidents(incidents), clean_points(tracks), RADIUS)
    else:
        out = classify_roads(load(args.vertices, VERTEX_FIELDS), tracks, incidents)
    out.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL
# Brute-force DuckDB statements (every segment against every point) of what
# the grid joins above must return.

_BASE_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM road_vertices WHERE x IS NOT NULL AND y IS NOT NULL AND x <> 0 AND y <> 0),
sq AS (SELECT vertex_id AS segment, road_id, seq AS seg, x AS x1, y AS y1,
              lead(x) OVER (PARTITION BY road_id ORDER BY seq, vertex_id) AS x2,
              lead(y) OVER (PARTITION BY road_id ORDER BY seq, vertex_id) AS y2 FROM v),
s AS (SELECT segment, road_id, seg, x1, y1, x2, y2, sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length
      FROM sq WHERE x2 IS NOT NULL),
p AS (SELECT DISTINCT id, x, y, insert_time FROM patrol_tracks
      WHERE x IS NOT NULL AND y IS NOT NULL AND x <> 0 AND y <> 0),
inc AS (SELECT incident_id, x, y, dispatch_time FROM incidents
        WHERE x IS NOT NULL AND y IS NOT NULL AND x <> 0 AND y <> 0),
proj AS (SELECT s.*, p.id, hour(p.insert_time) AS hr,
                CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0 THEN
                  ((p.x - x1) * (x2 - x1) + (p.y - y1) * (y2 - y1)) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) END AS t,
                p.x AS px, p.y AS py
         FROM s, p),
pairs AS (SELECT *, sqrt(power(px - (x1 + greatest(0.0, least(1.0, coalesce(t, 0.0))) * (x2 - x1)), 2)
                        + power(py - (y1 + greatest(0.0, least(1.0, coalesce(t, 0.0))) * (y2 - y1)), 2)) AS dist
          FROM proj),
near AS (SELECT * FROM pairs WHERE dist <= 50),
iproj AS (SELECT s.*, i.incident_id, hour(i.dispatch_time) AS hr,
                 CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) > 0 THEN
                   ((i.x - x1) * (x2 - x1) + (i.y - y1) * (y2 - y1)) / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) END AS t,
                 i.x AS px, i.y AS py
          FROM s, inc i),
inear AS (SELECT * FROM iproj WHERE sqrt(power(px - (x1 + greatest(0.0, least(1.0, coalesce(t, 0.0))) * (x2 - x1)), 2)
                        + power(py - (y1 + greatest(0.0, least(1.0, coalesce(t, 0.0))) * (y2 - y1)), 2)) <= 50)
"""


def _coverage_sql(cond: str, tag: str) -> str:
    """Per-segment points, covered pieces and blindness for points meeting ``cond``."""
    return f""",
pts_{tag} AS (SELECT segment, count(DISTINCT id) AS points FROM near WHERE {cond} GROUP BY ALL),
pc_{tag} AS (SELECT segment, floor(t * length / 20) AS piece, count(DISTINCT id) AS n FROM near
             WHERE {cond} AND t > 0 AND t < 1 AND dist < 50 GROUP BY ALL),
cov_{tag} AS (SELECT segment, count(*) FILTER (WHERE n >= 2) AS covered FROM pc_{tag} GROUP BY ALL),
seg_{tag} AS (SELECT s.road_id, s.seg, coalesce(points, 0) AS points, coalesce(covered, 0) AS covered,
                     coalesce(covered, 0) / (length / 20 + 1) AS density
              FROM s LEFT JOIN pts_{tag} USING (segment) LEFT JOIN cov_{tag} USING (segment)),
road_{tag} AS (SELECT road_id, count(*) AS segments,
                      count(*) FILTER (WHERE points < 20 AND density < 0.6) AS blind_segments,
                      (count(*) - count(*) FILTER (WHERE points < 20 AND density < 0.6)) / count(*) < 0.6 AS blind
               FROM seg_{tag} GROUP BY road_id),
ic_{tag} AS (SELECT s.road_id, coalesce(sum(n), 0)::BIGINT AS incidents FROM s LEFT JOIN
               (SELECT segment, count(DISTINCT incident_id) AS n FROM inear WHERE {cond} GROUP BY ALL) c
               USING (segment) GROUP BY s.road_id)"""


_ALL = _coverage_sql("TRUE", "all")
_MORNING = _coverage_sql("hr BETWEEN 6 AND 12", "am")
_AFTERNOON = _coverage_sql("hr BETWEEN 13 AND 20", "pm")

CLEAN_TRACKS_SQL = r"""
SELECT id, CASE WHEN x IS NOT NULL AND x <> 0 AND y IS NOT NULL AND y <> 0 AND insert_time IS NOT NULL
                 AND track_time IS NOT NULL AND track_time NOT IN ('', '###', '\N') THEN 'ok' ELSE 'bad' END AS status,
       CASE WHEN x <> 0 THEN x END AS x, CASE WHEN y <> 0 THEN y END AS y,
       CASE WHEN track_time NOT IN ('', '###', '\N') THEN track_time END AS track_time
FROM patrol_tracks"""

ROAD_SEGMENTS_SQL = _BASE_SQL + "SELECT road_id, seg, x1, y1, x2, y2, length FROM s"

RADIUS_JOIN_SQL = _BASE_SQL + """
SELECT i.incident_id, coalesce(list_sort(list(DISTINCT p.id) FILTER (WHERE p.id IS NOT NULL)), []) AS track_ids
FROM inc i LEFT JOIN p ON sqrt((i.x - p.x) * (i.x - p.x) + (i.y - p.y) * (i.y - p.y)) < 500
GROUP BY i.incident_id"""

RADIUS_PAIRS_SQL = _BASE_SQL + """
SELECT DISTINCT i.incident_id, p.id AS track_id, sqrt((i.x - p.x) * (i.x - p.x) + (i.y - p.y) * (i.y - p.y)) AS dist
FROM inc i JOIN p ON sqrt((i.x - p.x) * (i.x - p.x) + (i.y - p.y) * (i.y - p.y)) < 500"""

CORRIDOR_JOIN_SQL = _BASE_SQL + """
SELECT r.road_id, coalesce(list_sort(list(DISTINCT n.id) FILTER (WHERE n.id IS NOT NULL)), []) AS track_ids
FROM (SELECT DISTINCT road_id FROM v) r LEFT JOIN near n USING (road_id) GROUP BY r.road_id"""

SEGMENT_POINT_COUNTS_SQL = _BASE_SQL + _ALL + " SELECT road_id, seg, points FROM seg_all"

SEGMENT_DENSITY_SQL = _BASE_SQL + _ALL + " SELECT road_id, seg, covered, density FROM seg_all"

ROAD_INCIDENT_COUNTS_SQL = _BASE_SQL + _ALL + " SELECT road_id, incidents FROM ic_all"

TRACK_DAY_PARTS_SQL = """
SELECT DISTINCT id, hour(insert_time) AS hour,
       CASE WHEN hour(insert_time) BETWEEN 6 AND 12 THEN 'morning'
            WHEN hour(insert_time) BETWEEN 13 AND 20 THEN 'afternoon' END AS day_part
FROM patrol_tracks WHERE x IS NOT NULL AND y IS NOT NULL AND x <> 0 AND y <> 0 AND insert_time IS NOT NULL"""

SPATIAL_BLIND_ROADS_SQL = _BASE_SQL + _ALL + " SELECT road_id, segments, blind_segments, blind FROM road_all"

INCIDENT_BLIND_ROADS_SQL = _BASE_SQL + _ALL + """
SELECT road_id, incidents FROM road_all JOIN ic_all USING (road_id) WHERE blind AND incidents > 2"""

_TEMPORAL = _BASE_SQL + _ALL + _MORNING + _AFTERNOON + """,
temporal AS (SELECT road_id FROM road_am JOIN ic_am USING (road_id) JOIN road_pm p USING (road_id)
             JOIN ic_pm q USING (road_id)
             WHERE NOT road_am.blind AND ic_am.incidents = 0 AND p.blind AND q.incidents >= 1)
"""

ROAD_REPORT_SQL = _TEMPORAL + """
SELECT a.road_id, a.segments, a.blind_segments AS blind_segments_all, a.blind AS blind_all,
       am.blind AS blind_morning, pm.blind AS blind_afternoon,
       i.incidents AS incidents_all, im.incidents AS incidents_morning, ip.incidents AS incidents_afternoon
FROM road_all a JOIN road_am am USING (road_id) JOIN road_pm pm USING (road_id)
JOIN ic_all i USING (road_id) JOIN ic_am im USING (road_id) JOIN ic_pm ip USING (road_id)"""

TEMPORAL_BLIND_ROADS_SQL = _TEMPORAL + "SELECT road_id FROM temporal"

CLASSIFY_ROADS_SQL = _TEMPORAL + """
SELECT r.road_id,
       list_filter([CASE WHEN a.blind THEN 'spatial' END,
                    CASE WHEN a.blind AND i.incidents > 2 THEN 'incident' END,
                    CASE WHEN t.road_id IS NOT NULL THEN 'temporal' END], lambda x: x IS NOT NULL) AS labels
FROM (SELECT DISTINCT road_id FROM v) r
LEFT JOIN road_all a USING (road_id) LEFT JOIN ic_all i USING (road_id) LEFT JOIN temporal t USING (road_id)"""

ROAD_COVERAGE_TREND_SQL = _BASE_SQL + """,
d AS (SELECT DISTINCT CAST(dispatch_time AS DATE) AS day FROM inc WHERE dispatch_time IS NOT NULL),
n AS (SELECT near.*, CAST(p.insert_time AS DATE) AS day FROM near JOIN p USING (id) WHERE p.insert_time IS NOT NULL),
pts AS (SELECT segment, day, count(DISTINCT id) AS points FROM n GROUP BY ALL),
pc AS (SELECT segment, day, floor(t * length / 20) AS piece, count(DISTINCT id) AS c FROM n
       WHERE t > 0 AND t < 1 AND dist < 50 GROUP BY ALL),
cov AS (SELECT segment, day, count(*) FILTER (WHERE c >= 2) AS covered FROM pc GROUP BY ALL),
sd AS (SELECT s.road_id, s.segment, d.day, coalesce(points, 0) < 20 AND coalesce(covered, 0) / (length / 20 + 1) < 0.6 AS blind
       FROM s CROSS JOIN d LEFT JOIN pts USING (segment, day) LEFT JOIN cov USING (segment, day)),
rd AS (SELECT road_id, day, count(*) AS segments, count(*) FILTER (WHERE blind) AS blind_segments,
              count(*) FILTER (WHERE NOT blind) / count(*) < 0.6 AS blind FROM sd GROUP BY ALL),
ri AS (SELECT road_id, CAST(i.dispatch_time AS DATE) AS day, count(*) AS incidents FROM inear JOIN inc i USING (incident_id) GROUP BY ALL)
SELECT rd.*, coalesce(incidents, 0) AS incidents,
       CASE WHEN lag(blind) OVER w AND NOT blind THEN 'closed' WHEN NOT lag(blind) OVER w AND blind THEN 'opened' END AS change
FROM rd LEFT JOIN ri USING (road_id, day) WINDOW w AS (PARTITION BY road_id ORDER BY day)"""
