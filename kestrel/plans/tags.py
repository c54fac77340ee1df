"""Time-decayed user tag scores and the per-user tag documents built from them.

Daily tag files hold rows ``tagid, ctime, userid, usertype, rank, decay``. A
scored row (``usertype = 1``, ``rank > 0``, a decay factor) contributes
``rank * decay ^ age`` where ``age`` is its age in days at ``as_of``, rounded
half up. Scores are summed per user and tag. The per-user document lists
the user's tags by descending score and is keyed by the user id with its
digits reversed, which spreads consecutive ids over a keyed store.

Scale notes: scoring is one partially aggregated group-by. Documents nest
one entry per (user, tag), so even the busiest user's list is bounded by
the number of distinct tags, not by that user's row count.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import get_session, read_table

AS_OF = "2024-04-01 00:00:00"
TAG_SCHEMA = "tagid int, ctime long, userid long, usertype int, rank int, decay double"


def epoch_seconds(as_of: str) -> int:
    """Seconds since 1970 of a 'yyyy-MM-dd HH:mm:ss' time read as UTC."""
    t = dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def decayed_tag_scores(tags: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per user and tag: round(sum(rank * decay ^ age), 2), age in whole days half up."""
    now = epoch_seconds(as_of)
    scored = tags.where((F.col("usertype") == 1) & (F.col("rank") > 0) & F.col("decay").isNotNull())
    age = F.round((F.lit(now) - F.col("ctime")) / F.lit(86_400.0), 0)
    return (scored.groupBy("userid", "tagid")
            .agg(F.round(F.sum(F.col("rank") * F.pow(F.col("decay"), age)), 2).alias("score")))


def user_tag_documents(scores: DataFrame) -> DataFrame:
    """Per user: tags by descending score (ties by tagid) and the JSON document."""
    ordered = (scores.groupBy("userid")
               .agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("score")).alias("neg"), F.col("tagid"))))
                   .alias("entries")))
    tags = F.transform("entries", lambda e: F.struct(
        e["tagid"].alias("tagid"), F.col("userid").alias("uid"), (-e["neg"]).alias("realrank")))
    return (ordered.select(F.reverse(F.col("userid").cast("string")).alias("row_key"),
                           "userid", tags.alias("tags"))
            .withColumn("doc", F.to_json("tags")))


def read_daily_tag_files(spark: SparkSession, folder: str, first_day: str, last_day: str,
                         day_regex: str = r"tags_(\d{8})\.txt$", sep: str = "\t") -> DataFrame:
    """Rows of the daily tag files under ``folder`` for days in [first_day, last_day].

    The day of a file is the first group of ``day_regex`` matched against its
    path (by default files named ``tags_yyyyMMdd.txt``). Days without a file
    are simply absent. A record with a wrong field count or a bad number
    fails the load.
    """
    rows = (spark.read.schema(TAG_SCHEMA).option("sep", sep).option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").csv(folder)
            .withColumn("file_day", F.regexp_extract(F.col("_metadata.file_path"), day_regex, 1)))
    return rows.where((F.col("file_day") >= first_day) & (F.col("file_day") <= last_day))


def load_daily_tags(spark: SparkSession, folder: str, table: str, first_day: str,
                    last_day: str, day_regex: str = r"tags_(\d{8})\.txt$") -> DataFrame:
    """Append the daily tag files of a day range to the tag table at ``table``.

    The table is created by the first append; reloading days appends them
    again. Returns the rows loaded per day.
    """
    rows = read_daily_tag_files(spark, folder, first_day, last_day, day_regex)
    rows.write.mode("append").partitionBy("file_day").parquet(table)
    return loaded_days(spark, table)


def loaded_days(spark: SparkSession, table: str) -> DataFrame:
    """Rows per ``file_day`` of the tag table."""
    rows = spark.read.parquet(table).withColumn("file_day", F.col("file_day").cast("string"))
    return rows.groupBy("file_day").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- table jobs

def decayed_tag_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Decayed scores per user and tag as of 2024-04-01."""
    return decayed_tag_scores(read_table(spark, root, "user_tags"))


def user_tag_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """One keyed tag document per scored user."""
    return user_tag_documents(decayed_tag_scores(read_table(spark, root, "user_tags")))


def main(argv: list[str] | None = None) -> None:
    """Tag jobs: ``load`` appends daily files to the tag table; ``documents`` writes
    one keyed document per user from the table, replacing the stored ones.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["load", "documents"])
    parser.add_argument("--input", required=True, help="daily file folder, or the tag table")
    parser.add_argument("--output", required=True, help="tag table, or document table")
    parser.add_argument("--first-day", default="20240101")
    parser.add_argument("--last-day", default="20240331")
    parser.add_argument("--as-of", default=AS_OF)
    args = parser.parse_args(argv)
    spark = get_session("tags")
    if args.job == "load":
        load_daily_tags(spark, args.input, args.output, args.first_day, args.last_day)
    else:
        docs = user_tag_documents(decayed_tag_scores(spark.read.parquet(args.input), args.as_of))
        docs.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL

DECAYED_TAG_SCORES_SQL = """
SELECT userid, tagid,
       round(sum(rank * pow(decay, round((1711929600 - ctime) / 86400.0))), 2) AS score
FROM user_tags WHERE usertype = 1 AND rank > 0 AND decay IS NOT NULL GROUP BY userid, tagid"""

USER_TAG_DOCUMENTS_SQL = "WITH s AS (" + DECAYED_TAG_SCORES_SQL + """)
SELECT reverse(CAST(userid AS VARCHAR)) AS row_key, userid,
       list({'tagid': tagid, 'uid': userid, 'realrank': score} ORDER BY score DESC, tagid) AS tags,
       '[' || string_agg('{"tagid":' || tagid || ',"uid":' || userid || ',"realrank":' || CAST(score AS VARCHAR) || '}',
                         ',' ORDER BY score DESC, tagid) || ']' AS doc
FROM s GROUP BY userid"""
