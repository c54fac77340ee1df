"""TV audience ratings from raw set-top box viewing logs.

A box delivers one markup line per viewing date::

    <StbLog><WIC stbNum=".." date="yyyy-MM-dd"><A e="HH:mm:ss" s="HH:mm:ss" sn="channel" p="title" />...

The pipeline is one lazy plan:

``parse_viewing_logs`` (lines -> views) -> ``expand_minutes`` (views -> one row per
clock minute) -> per-minute distinct counts (``concurrent_viewers``,
``audience``) -> ``ratings`` (rating, reach and share against a fixed panel).

Scale notes. Parsing is row-local (array functions over the regex matches
of one line, no shuffle). Repeated deliveries of the same line are removed
with one shuffle on the line text where the result counts views (views,
minutes, daily seconds); the per-minute distinct counts skip that shuffle,
since a repeated line only repeats boxes already counted. For these counts the
views of a box and day come together first, one row each, and give up the
minutes that an earlier view touched. What is left is cut every few hours, and changes
the number of viewers at two minutes only. These changes are summed, and no row for
each box and minute is ever made. A hot box spreads over its days.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import clock_duration
from kestrel.functions.text import decode_xml_entities, normalize_title
from kestrel.session import get_session, read_table, spread

PANEL_SIZE = 25_000
REACH_SECONDS = 60
LAST_MINUTE = 1439
#: Minutes in a part of the day that is counted by itself; few views go on into the next one.
PART_MINUTES = 180

_ELEMENT = r"(?i)<a\s[^>]*>?"
_WIC = r"(?i)<wic\s[^>]*"
_CLOCK = r"^[0-9]+:[0-9]+:[0-9]+$"


def _attr(text: Column, name: str) -> Column:
    """Value of attribute ``name`` (any case) inside one tag's text, '' if absent."""
    return F.regexp_extract(text, rf'(?i)\s{name}="([^"]*)"', 1)


def _clock_seconds(clock: Column) -> Column:
    """``h:m:s`` as h*3600 + m*60 + s with no range check; null if not three integers or too large a sum."""
    parts = F.substring_index(clock, ":", 1), F.substring_index(F.substring_index(clock, ":", 2), ":", -1), F.substring_index(clock, ":", -1)
    hours, minutes, seconds = (part.try_cast("int").cast("long") for part in parts)
    return F.when(clock.rlike(_CLOCK), (hours * 3600 + minutes * 60 + seconds).try_cast("int"))


def valid_log_lines(lines: DataFrame, line_col: str = "line") -> Column:
    """True for lines whose WIC element names a non-empty box and date."""
    wic = F.regexp_extract(F.col(line_col), _WIC, 0)
    return (_attr(wic, "stbnum") != "") & (_attr(wic, "date") != "")


def parse_viewing_logs(lines: DataFrame, line_col: str = "line", distinct: bool = True) -> DataFrame:
    """One row per viewing span of each distinct log line.

    Lines without a box or a date give nothing. Elements are read in order;
    the first one that is incomplete, lacks ``e``, ``s``, ``p`` or ``sn`` or has a
    clock that is not three integers ends the line, and earlier views stay.
    Identical views from different lines are all kept.

    Repeated deliveries of a line are told by a digest of the line, so only
    digests and parsed elements are shuffled, never the raw text.
    ``distinct=False`` skips removing them and saves that shuffle. Only callers whose results are distinct
    counts of boxes (viewers, reach, share) may use it: a repeated line
    repeats views of boxes already counted.
    """
    source = lines.select(F.col(line_col).alias("line"))
    wic = F.regexp_extract("line", _WIC, 0)
    digest = [F.sha2("line", 256).alias("digest")] if distinct else []
    with_box = (source.select(_attr(wic, "stbnum").alias("box_id"),
                              _attr(wic, "date").alias("day"),
                              F.regexp_extract_all("line", F.lit(_ELEMENT), 0).alias("elements"), *digest)
                .where((F.col("box_id") != "") & (F.col("day") != "")))

    def attributes(el: Column) -> Column:
        return F.struct(el.endswith(">").alias("closed"), _attr(el, "e").alias("e"),
                        _attr(el, "s").alias("s"), _attr(el, "sn").alias("sn"),
                        _attr(el, "p").alias("p"))

    def parse_element(a: Column) -> Column:
        return F.struct((a["closed"] & (a["sn"] != "") & (a["p"] != "")).alias("complete"), a["sn"].alias("sn"), a["p"].alias("p"),
                        _clock_seconds(a["s"]).alias("start_s"), _clock_seconds(a["e"]).alias("end_s"))

    # Two passes over the elements: the regexes run once per element in the first, the clock arithmetic
    # reads their results in the second. Both come before the shuffle, so it carries numbers, not clock texts.
    parsed = with_box.withColumn("parsed", F.transform(F.transform("elements", attributes), parse_element)).drop("elements")
    if distinct:
        parsed = parsed.dropDuplicates(["digest"])
    first_bad = F.array_position(F.transform("parsed", lambda x: ~x["complete"] | x["start_s"].isNull() | x["end_s"].isNull()), True)
    kept = F.when(first_bad == 0, F.col("parsed")).otherwise(
        F.slice("parsed", 1, first_bad - 1))
    views = (parsed.select("box_id", "day", F.explode(kept).alias("v"))
             .select("box_id", "day",
                     decode_xml_entities(F.col("v.sn")).alias("channel"),
                     normalize_title(F.col("v.p")).alias("program"),
                     F.col("v.start_s").alias("start_s"),
                     F.col("v.end_s").alias("end_s")))
    return views.withColumn("duration", clock_duration(F.col("start_s"), F.col("end_s")))


def first_minute(start_s: Column) -> Column:
    """The clock minute in which a span starts."""
    return F.floor(start_s / 60).cast("int")


def last_minute(start_s: Column, end_s: Column) -> Column:
    """The last clock minute that a span touches: 23:59 when its end hour is before its start hour."""
    return F.when(F.floor(end_s / 3600) < F.floor(start_s / 3600), F.lit(LAST_MINUTE)).otherwise(F.floor(end_s / 60).cast("int"))


def touched_minutes(start_s: Column, end_s: Column) -> Column:
    """Array of clock minutes a span touches, both ends included; none if its last minute comes before its first."""
    lo, hi = first_minute(start_s), last_minute(start_s, end_s)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def expand_minutes(views: DataFrame) -> DataFrame:
    """One row per view and clock minute touched; seconds are ignored."""
    return views.select(
        "box_id", "day", "channel", "program", "start_s", "end_s",
        F.explode(touched_minutes(F.col("start_s"), F.col("end_s"))).alias("minute"))


def spans_by_box(views: DataFrame, *columns: Column | str) -> DataFrame:
    """First and last minute (``lo``, ``hi``) of every view that touches one, with all of a box and day in one partition."""
    lo, hi = first_minute(F.col("start_s")), last_minute(F.col("start_s"), F.col("end_s"))
    return views.select("box_id", "day", *columns, lo.alias("lo"), hi.alias("hi")).where("lo <= hi").repartition("day", "box_id")


def new_from(*keys: str, among: Column | None = None) -> Column:
    """The first minute of a span that no earlier span of the same keys touches; beyond ``hi`` if there is none.

    The minutes from there to ``hi`` are disjoint between spans, so they can be
    counted without removing repeats. With ``among`` only such spans count as earlier.
    """
    earlier = Window.partitionBy("day", "box_id", *keys).orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    hi = F.col("hi") if among is None else F.when(among, F.col("hi"))
    return F.greatest("lo", F.max(hi).over(earlier) + 1)


def _per_minute(spans: DataFrame, keys: list[str], counts: list[str], together: bool = False) -> DataFrame:
    """Per day, minute and ``keys``: the sums of ``counts`` over the spans (``lo`` to ``hi``) that touch the minute.

    A span changes the counts at two minutes only. Spans are cut into parts of the
    day and running counts start anew in each, so a part needs no rows of others. With
    ``together`` the rows whose key is null count all keys as one: they become the
    column ``concurrent`` of the others, before there is a row for each minute.
    """
    part = F.explode(F.sequence(*(F.floor(F.col(c) / PART_MINUTES).cast("int") for c in ("lo", "hi"))))
    start, end = F.greatest("lo", F.col("part") * PART_MINUTES), (F.col("part") + 1) * PART_MINUTES
    changes = spans.select("day", *keys, *counts, "lo", "hi", part.alias("part")).select(*keys, "day", "part", F.inline(F.array(
        F.struct(start.alias("minute"), *counts),
        F.struct((F.col("hi") + 1).alias("minute"), *((-F.col(c)).alias(c) for c in counts))))).where(F.col("minute") < end)
    sums = changes.groupBy(*keys, "day", "part", "minute").agg(*(F.sum(c).alias(c) for c in counts))
    if together:
        sums = sums.repartition("day", "part")
    order = Window.partitionBy("part", "day", *keys).orderBy("minute")
    steady = sums.select(*keys, "day", "part", "minute", F.coalesce(F.lead("minute").over(order), end).alias("next"), *(F.sum(c).over(order).alias(c) for c in counts))
    watched, length = F.col(counts[0]) > 0, F.col("next") - F.col("minute")
    if not together:
        return steady.where(watched).select(*keys, "day", *counts, F.explode(F.sequence("minute", F.col("next") - 1)).alias("minute"))
    # The counts of all keys for each minute up to the end of the part, so minutes are looked up from the end.
    whole = Window.partitionBy("part", "day").orderBy(*keys, "minute").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everyone = F.flatten(F.collect_list(F.when(F.col(keys[0]).isNull(), F.array_repeat(counts[0], length))).over(whole))
    found = steady.withColumn("everyone", everyone).where(watched & F.col(keys[0]).isNotNull())
    return found.select(*keys, "day", *counts, "minute", F.posexplode(F.slice("everyone", F.col("minute") - end, length)).alias("after", "concurrent")).withColumn(
        "minute", F.col("minute") + F.col("after")).drop("after")


def concurrent_viewers(views: DataFrame) -> DataFrame:
    """Distinct boxes watching anything in each day and clock minute."""
    spans = spans_by_box(views).select("day", new_from().alias("lo"), "hi", F.lit(1).alias("viewers")).where("lo <= hi")
    return _per_minute(spans, [], ["viewers"]).select("day", "minute", "viewers")


def _audience(views: DataFrame, key: str, reach_s: int, together: bool) -> DataFrame:
    """Viewers and reached boxes per ``key``, day and minute; ``together`` adds the viewers of all keys as ``concurrent``."""
    long = F.col("end_s") - F.col("start_s") > reach_s
    spans = spans_by_box(views, key, long.alias("long")).select(
        "day", key, "hi", new_from(key).alias("seen"), F.when(F.col("long"), new_from(key, among=F.col("long"))).alias("reached"),
        *([new_from().alias("any")] if together else []))
    counted = [("seen", F.col(key), 1, 0), ("reached", F.col(key), 0, 1), *([("any", F.lit(None), 1, 0)] if together else [])]
    new = spans.select("day", "hi", F.inline(F.array(*(
        F.struct(of.cast("string").alias(key), F.col(lo).alias("lo"), F.lit(viewers).alias("viewers"), F.lit(reached).alias("reached"))
        for lo, of, viewers, reached in counted)))).where("lo <= hi")
    return _per_minute(new, [key], ["viewers", "reached"], together)


def audience(views: DataFrame, key: str = "channel", reach_s: int = REACH_SECONDS) -> DataFrame:
    """Per ``key`` (channel or program), day and minute: viewers and reached boxes.

    ``reached`` counts boxes with a view of that key over ``reach_s`` seconds
    by the raw end minus start, so a view crossing midnight never reaches.
    """
    return _audience(views, key, reach_s, together=False).select(key, "day", "minute", "viewers", "reached")


def daily(views: DataFrame, key: str = "channel") -> DataFrame:
    """Per ``key`` and day: distinct boxes and seconds watched per box (integer division)."""
    per_box = views.groupBy(key, "day", "box_id").agg(F.sum("duration").alias("secs"))
    return (per_box.groupBy(key, "day")
            .agg(F.count(F.lit(1)).alias("boxes"), F.sum("secs").alias("secs"))
            .select(key, "day", "boxes",
                    F.expr("secs div boxes").alias("seconds_per_box")))


def ratings(views: DataFrame, key: str = "channel", universe: int = PANEL_SIZE,
            reach_s: int = REACH_SECONDS) -> DataFrame:
    """Rating, reach and share percentages per ``key``, day and minute.

    rating = viewers / universe, reach = reached / universe and share =
    viewers / all boxes watching that minute, each times 100.
    """
    counts = _audience(views, key, reach_s, together=True)
    return counts.select(
        key, "day", "minute",
        (F.col("viewers") / F.lit(universe) * 100).alias("rating"),
        (F.col("reached") / F.lit(universe) * 100).alias("reach"),
        (F.col("viewers") / F.col("concurrent") * 100).alias("share"))


# ---------------------------------------------------------------- table jobs

def _views(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    lines = read_table(spark, root, "tv_logs").select("line")
    return parse_viewing_logs(lines if distinct else spread(lines), distinct=distinct)


def parse_viewing_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Views parsed from the ``tv_logs`` table of ``root``."""
    return _views(spark, root)


def expand_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    """Minute rows of every view in ``tv_logs``."""
    return expand_minutes(_views(spark, root))


def concurrent_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct boxes per day and minute over ``tv_logs``."""
    return concurrent_viewers(_views(spark, root, distinct=False))


def channel_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, day and minute: viewers and reached boxes."""
    return audience(_views(spark, root, distinct=False), "channel")


def program_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Per programme title, day and minute: viewers and reached boxes."""
    return audience(_views(spark, root, distinct=False), "program")


def channel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and day: boxes and seconds per box."""
    return daily(_views(spark, root), "channel")


def program_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Per programme and day: boxes and seconds per box."""
    return daily(_views(spark, root), "program")


def channel_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Channel ratings per minute from the raw ``tv_logs`` lines."""
    return ratings(_views(spark, root, distinct=False), "channel")


def program_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Programme ratings per minute from the raw ``tv_logs`` lines."""
    return ratings(_views(spark, root, distinct=False), "program")


# ---------------------------------------------------------------- entry point

def read_log_lines(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    """Log lines with their file names, from text files or a Parquet table."""
    if fmt == "text":
        return (spark.read.text(source)
                .select(F.col("value").alias("line"),
                        F.col("_metadata.file_name").alias("file_name")))
    return spark.read.parquet(source).select("line", "file_name")


def main(argv: list[str] | None = None) -> None:
    """Run one audience job: ``python -m kestrel.plans.audience JOB --input .. --output ..``.

    Jobs: ``views`` writes the parsed views (and, with ``--quarantine``, the
    lines without box or date); ``channel-ratings`` and ``program-ratings``
    write the ratings tables. Each rerun replaces its output.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["views", "channel-ratings", "program-ratings"])
    parser.add_argument("--input", required=True, help="log text files or a Parquet table")
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine", help="where to write lines without box or date")
    parser.add_argument("--panel", type=int, default=PANEL_SIZE)
    args = parser.parse_args(argv)
    spark = get_session("audience")
    lines = read_log_lines(spark, args.input, args.format)
    if args.quarantine:
        lines.where(~valid_log_lines(lines)).write.mode("overwrite").parquet(args.quarantine)
    if args.job == "views":
        out = parse_viewing_logs(lines)
    else:
        views = parse_viewing_logs(spread(lines), distinct=False)
        out = ratings(views, "channel" if args.job == "channel-ratings" else "program", args.panel)
    out.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of what each job returns, over the tables
# registered as views under their own names. Tests compare the jobs with them.

VIEWS_SQL = r"""
WITH lines AS (SELECT DISTINCT line FROM tv_logs),
boxed AS (
  SELECT line,
         regexp_extract(regexp_extract(line, '(?i)<wic\s[^>]*', 0), '(?i)\sstbnum="([^"]*)"', 1) AS box_id,
         regexp_extract(regexp_extract(line, '(?i)<wic\s[^>]*', 0), '(?i)\sdate="([^"]*)"', 1) AS day,
         regexp_extract_all(line, '(?i)<a\s[^>]*>?') AS els
  FROM lines),
el AS (
  SELECT line, box_id, day, unnest(els) AS el, generate_subscripts(els, 1) AS idx
  FROM boxed WHERE box_id <> '' AND day <> ''),
attrs AS (
  SELECT *, regexp_extract(el, '(?i)\se="([^"]*)"', 1) AS e,
            regexp_extract(el, '(?i)\ss="([^"]*)"', 1) AS s,
            regexp_extract(el, '(?i)\ssn="([^"]*)"', 1) AS sn,
            regexp_extract(el, '(?i)\sp="([^"]*)"', 1) AS p
  FROM el),
secs AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]+:[0-9]+:[0-9]+') THEN
      TRY_CAST(split_part(s, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(s, ':', 2) AS INTEGER) * 60
      + TRY_CAST(split_part(s, ':', 3) AS INTEGER) END AS start_s,
    CASE WHEN regexp_full_match(e, '[0-9]+:[0-9]+:[0-9]+') THEN
      TRY_CAST(split_part(e, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part(e, ':', 2) AS INTEGER) * 60
      + TRY_CAST(split_part(e, ':', 3) AS INTEGER) END AS end_s
  FROM attrs),
flagged AS (
  SELECT *, (suffix(el, '>') AND e <> '' AND s <> '' AND sn <> '' AND p <> ''
             AND start_s IS NOT NULL AND end_s IS NOT NULL) AS ok
  FROM secs),
cut AS (
  SELECT *, min(CASE WHEN NOT ok THEN idx END) OVER (PARTITION BY line) AS first_bad FROM flagged),
views AS (
  SELECT box_id, day,
         replace(replace(replace(replace(replace(sn, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS channel,
         split_part(url_decode(replace(p, '+', ' ')), '(', 1) AS program,
         start_s, end_s,
         CASE WHEN end_s < start_s THEN end_s - start_s + 86400 ELSE end_s - start_s END AS duration
  FROM cut WHERE first_bad IS NULL OR idx < first_bad),
minutes AS (
  SELECT *, unnest(CASE WHEN start_s // 60 <= (CASE WHEN end_s // 3600 < start_s // 3600 THEN 1439 ELSE end_s // 60 END)
                   THEN range(start_s // 60, (CASE WHEN end_s // 3600 < start_s // 3600 THEN 1439 ELSE end_s // 60 END) + 1)
                   ELSE [] END) AS minute
  FROM views)
"""

PARSE_VIEWING_LOGS_SQL = VIEWS_SQL + "SELECT box_id, day, channel, program, start_s, end_s, duration FROM views"

EXPAND_MINUTES_SQL = VIEWS_SQL + (
    "SELECT box_id, day, channel, program, start_s, end_s, CAST(minute AS INTEGER) AS minute FROM minutes")

CONCURRENT_VIEWERS_SQL = VIEWS_SQL + (
    "SELECT day, CAST(minute AS INTEGER) AS minute, count(DISTINCT box_id) AS viewers "
    "FROM minutes GROUP BY day, minute")


def _audience_sql(key: str) -> str:
    return VIEWS_SQL + f"""
SELECT {key}, day, CAST(minute AS INTEGER) AS minute, count(DISTINCT box_id) AS viewers,
       count(DISTINCT CASE WHEN end_s - start_s > 60 THEN box_id END) AS reached
FROM minutes GROUP BY {key}, day, minute"""


def _daily_sql(key: str) -> str:
    return VIEWS_SQL + f"""
SELECT {key}, day, count(DISTINCT box_id) AS boxes,
       CAST(sum(duration) // count(DISTINCT box_id) AS BIGINT) AS seconds_per_box
FROM views GROUP BY {key}, day"""


def _ratings_sql(key: str) -> str:
    return VIEWS_SQL + f""",
aud AS (SELECT {key}, day, minute, count(DISTINCT box_id) AS viewers,
               count(DISTINCT CASE WHEN end_s - start_s > 60 THEN box_id END) AS reached
        FROM minutes GROUP BY {key}, day, minute),
conc AS (SELECT day, minute, count(DISTINCT box_id) AS concurrent FROM minutes GROUP BY day, minute)
SELECT {key}, aud.day, CAST(aud.minute AS INTEGER) AS minute,
       viewers / 25000.0 * 100 AS rating, reached / 25000.0 * 100 AS reach,
       viewers / concurrent * 100 AS share
FROM aud JOIN conc USING (day, minute)"""


CHANNEL_AUDIENCE_SQL = _audience_sql("channel")
PROGRAM_AUDIENCE_SQL = _audience_sql("program")
CHANNEL_DAILY_SQL = _daily_sql("channel")
PROGRAM_DAILY_SQL = _daily_sql("program")
CHANNEL_RATINGS_SQL = _ratings_sql("channel")
PROGRAM_RATINGS_SQL = _ratings_sql("program")
