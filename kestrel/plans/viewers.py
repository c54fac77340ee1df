"""Planning with viewing logs: minutes per box, channel switches, advertising slots and forecasts.

All jobs work on views (``kestrel.plans.audience``). The views of a box and day
come together first, one row each; the minutes that they touch are only looked
at there and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.audience import (EXPAND_MINUTES_SQL, LAST_MINUTE, PARSE_VIEWING_LOGS_SQL, REACH_SECONDS,
                                    new_from, parse_viewing_logs, spans_by_box, touched_minutes)
from kestrel.session import read_table, saved, spread

#: Advertising slots to choose.
SLOTS = 20
#: Earlier days that a forecast looks at.
HISTORY_DAYS = 28


def box_daily_minutes(views: DataFrame) -> DataFrame:
    """Per box and day, the number of distinct clock minutes watched over all channels."""
    spans = spans_by_box(views).withColumn("new", new_from()).where("new <= hi")
    return spans.groupBy("box_id", "day").agg(F.sum(F.col("hi") - F.col("new") + 1).alias("minutes"))


def audience_flow(views: DataFrame) -> DataFrame:
    """Per day and pair of channels: switches from one to the other, and how many boxes made them.

    The views of a box and day are ordered by start, end and channel, and each
    leads to the next one. Equal views count once.
    """
    order = Window.partitionBy("box_id", "day").orderBy("start_s", "end_s", "channel")
    steps = (views.select("box_id", "day", "channel", "start_s", "end_s").distinct()
             .select("box_id", "day", F.col("channel").alias("from_channel"), F.lead("channel").over(order).alias("to_channel"))
             .where(F.col("from_channel") != F.col("to_channel")))
    per_box = steps.groupBy("box_id", "day", "from_channel", "to_channel").agg(F.count("*").alias("switches"))
    return per_box.groupBy("day", "from_channel", "to_channel").agg(F.sum("switches").alias("switches"), F.count("*").alias("boxes"))


def plan_ad_slots(views: DataFrame, slots: int = SLOTS, reach_s: int = REACH_SECONDS) -> DataFrame:
    """The slots (channel, day and hour) that together reach the most boxes, chosen one after another.

    Each time the slot goes next that reaches the most boxes not reached so far;
    ties go to the lower day, hour and channel. A slot reaches a box by a view of
    more than ``reach_s`` seconds that touches a minute of that hour. Every box is
    one row with the slots that reach it, so each choice is one count over the
    boxes that are left.
    """
    spark = views.sparkSession
    hours = F.array_distinct(F.transform(touched_minutes(F.col("start_s"), F.col("end_s")), lambda m: F.floor(m / 60).cast("int")))
    slot = F.struct("day", "hour", "channel")
    boxes = saved(views.where(F.col("end_s") - F.col("start_s") > reach_s)
                  .select("box_id", "day", "channel", F.explode(hours).alias("hour"))
                  .groupBy("box_id").agg(F.collect_set(slot).alias("slots")), "reached")
    chosen, total, left = [], 0, boxes
    for position in range(1, slots + 1):
        best = (left.select(F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("boxes"))
                .orderBy(F.desc("boxes"), "slot").first())
        if best is None:
            break
        day, hour, channel = best.slot
        total += best.boxes
        chosen.append((position, day, hour, channel, best.boxes, total))
        left = left.where(~F.array_contains("slots", F.struct(F.lit(day).alias("day"), F.lit(hour).alias("hour"), F.lit(channel).alias("channel"))))
    return spark.createDataFrame(chosen, "position int, day string, hour int, channel string, new_boxes long, total_boxes long")


def hourly_audience(views: DataFrame) -> DataFrame:
    """Distinct boxes per channel, real day and hour."""
    day = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("day").try_cast("date"))
    minutes = F.filter(touched_minutes(F.col("start_s"), F.col("end_s")), lambda m: m <= LAST_MINUTE)
    hours = F.array_distinct(F.transform(minutes, lambda m: F.floor(m / 60).cast("int")))
    return (views.select("channel", day.alias("day"), "box_id", F.explode(hours).alias("hour")).where(F.col("day").isNotNull())
            .distinct().groupBy("channel", "day", "hour").agg(F.count("*").alias("actual")))


def forecast_audience(views: DataFrame, history: int = HISTORY_DAYS) -> DataFrame:
    """Expected and actual audience per channel and hour, for the last known day and the one after.

    The forecast is the mean over the ``history`` days before, hours without an
    audience included. A day on which no channel has any audience counts as
    missing, not as empty; without any earlier day the forecast is 0.
    """
    audience = saved(hourly_audience(views), "audience")
    last = audience.agg(F.max("day")).first()[0]
    ahead = F.array(F.lit(last).cast("date"), F.date_add(F.lit(last).cast("date"), 1))
    rows = audience.select("channel").distinct().withColumn("day", F.explode(ahead)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    earlier = audience.withColumn("target", F.explode(ahead)).where((F.col("day") < F.col("target")) & (F.col("day") >= F.date_sub("target", history)))
    days = earlier.groupBy("target").agg(F.count_distinct("day").alias("days"))
    means = earlier.groupBy("channel", "target", "hour").agg(F.sum("actual").alias("sum")).join(days, "target").select(
        "channel", F.col("target").alias("day"), "hour", (F.col("sum") / F.col("days")).alias("forecast"))
    known = F.when(F.col("day") == F.lit(last), F.coalesce("actual", F.lit(0).cast("long")))
    return (rows.join(means, ["channel", "day", "hour"], "left").join(audience, ["channel", "day", "hour"], "left")
            .select("channel", "day", "hour", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), known.alias("actual")))


# ---------------------------------------------------------------- table jobs

def _views(spark: SparkSession, root: str) -> DataFrame:
    # A repeated line only repeats views that these jobs count once.
    return parse_viewing_logs(spread(read_table(spark, root, "tv_logs")), distinct=False)


def box_daily_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct minutes watched per box and day."""
    return box_daily_minutes(_views(spark, root))


def audience_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Switches between channels per day."""
    return audience_flow(_views(spark, root))


def plan_ad_slots_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 slots that together reach the most boxes."""
    return plan_ad_slots(_views(spark, root))


def forecast_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected audience per channel and hour for the last known day and the one after."""
    return forecast_audience(_views(spark, root))


# ---------------------------------------------------------------- reference SQL

BOX_DAILY_MINUTES_SQL = f"SELECT box_id, day, count(DISTINCT minute) AS minutes FROM ({EXPAND_MINUTES_SQL}) GROUP BY box_id, day"

AUDIENCE_FLOW_SQL = f"""
WITH v AS (SELECT DISTINCT box_id, day, channel, start_s, end_s FROM ({PARSE_VIEWING_LOGS_SQL})),
s AS (SELECT *, lead(channel) OVER (PARTITION BY box_id, day ORDER BY start_s, end_s, channel) AS next FROM v)
SELECT day, channel AS from_channel, next AS to_channel, count(*) AS switches, count(DISTINCT box_id) AS boxes
FROM s WHERE next <> channel GROUP BY ALL"""
