"""Interests of users by the tags that they hold: related tags, and segments of similar users.

Scale notes. Pairs of tags are never listed per user, which would grow with the
square of a user's tags. Instead the users are dealt into parts, and each task
counts the pairs of two blocks of tags for one part in a single matrix product.
A user's vector of interests holds only the user's own tags, so segments cost
what users hold, not users times all tags.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil, fsum

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.tags import decayed_tag_scores
from kestrel.session import read_table, saved

#: Related tags listed for each tag.
RELATED = 10
#: Users in a part, and tags in a block, about.
PART_USERS = 20_000
BLOCK_TAGS = 1_000
#: Groups of users, and starts of which the best one is kept.
SEGMENTS = 8
STARTS = 3


def held_tags(tags: DataFrame) -> DataFrame:
    """Distinct (userid, tagid) of the scored rows."""
    return tags.where((F.col("usertype") == 1) & (F.col("rank") > 0) & F.col("decay").isNotNull()).select("userid", "tagid").distinct()


def shared_users(held: DataFrame) -> DataFrame:
    """Users that hold both tags, for every pair ``a`` < ``b`` with any."""
    held = saved(held, "held")
    blocks = ceil(held.select("tagid").distinct().count() / BLOCK_TAGS)
    parts = ceil(held.select("userid").distinct().count() / PART_USERS)
    if not blocks:
        return held.sparkSession.createDataFrame([], "a int, b int, shared_users long")
    block = F.pmod(F.xxhash64("tagid"), F.lit(blocks)).cast("int")
    tasks = held.select(F.pmod(F.xxhash64("userid", F.lit(1)), F.lit(parts)).cast("int").alias("part"), block.alias("block"), "userid", "tagid",
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        users, user = np.unique(rows["userid"], return_inverse=True)
        tags, tag = np.unique(rows["tagid"], return_inverse=True)
        first = np.zeros(len(tags), bool)
        first[tag[rows["block"] == rows["one"]]] = True
        both = np.zeros((len(tags), len(tags)), np.float32)
        order = np.argsort(user, kind="stable")
        user, tag = user[order], tag[order]
        for start in range(0, len(users), 4096):
            s, e = np.searchsorted(user, [start, start + 4096])
            holds = np.zeros((min(4096, len(users) - start), len(tags)), np.float32)
            holds[user[s:e] - start, tag[s:e]] = 1
            both += holds.T @ holds
        wanted = np.triu(both > 0, 1)
        if rows["one"].iat[0] != rows["two"].iat[0]:  # pairs inside a block are counted by its own task
            wanted &= first[:, None] != first[None, :]
        a, b = np.nonzero(wanted)
        return pd.DataFrame({"a": tags[a], "b": tags[b], "n": both[a, b].astype(np.int64)})

    pairs = tasks.select("part", "block", "userid", "tagid", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    counted = pairs.groupBy("part", "one", "two").applyInPandas(count, "a int, b int, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("shared_users"))


def related_tags(tags: DataFrame, most: int = RELATED) -> DataFrame:
    """For every tag the ``most`` tags that its users hold most often, by shared users over users of either tag."""
    held = held_tags(tags)
    users = saved(held.groupBy("tagid").agg(F.count("*").alias("users")), "tag-users")
    shared = shared_users(held)
    both = shared.select(F.inline(F.array(*(
        F.struct(F.col(x).alias("tagid"), F.col(y).alias("related_tagid"), F.col("shared_users").alias("shared_users")) for x, y in ("ab", "ba")))))
    other = users.select(F.col("tagid").alias("related_tagid"), F.col("users").alias("others"))
    scored = both.join(users, "tagid").join(other, "related_tagid").withColumn(
        "similarity", F.col("shared_users") / (F.col("users") + F.col("others") - F.col("shared_users")))
    order = Window.partitionBy("tagid").orderBy(F.desc("similarity"), "related_tagid")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "tagid", "position", "related_tagid", "shared_users", "similarity")


def user_segments(scores: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Groups of users with similar shares of interest in all tags, numbered from 1.

    ``scores`` has ``userid``, ``tagid`` and ``score``; scores of 0 are left out. Of
    several starts the one with the smallest squared distances is kept.
    """
    scores = saved(scores.where(F.col("score") != 0), "scores")
    tags = [row.tagid for row in scores.select("tagid").distinct().orderBy("tagid").collect()]  # the columns of a user's vector
    spark = scores.sparkSession
    if not tags:
        return spark.createDataFrame([], "userid long, segment int")

    @F.udf(VectorUDT())
    def shares(held):
        total = fsum(row.score for row in held)
        return Vectors.sparse(len(tags), [(bisect_left(tags, row.tagid), row.score / total) for row in held])

    held = scores.groupBy("userid").agg(F.sort_array(F.collect_list(F.struct("tagid", "score"))).alias("held"))
    users = saved(held.select("userid", shares("held").alias("features")), "interests")
    if users.select("features").distinct().limit(2).count() < 2:
        return users.select("userid", F.lit(1).alias("segment"))
    users.persist()
    models = [KMeans(k=segments, maxIter=60, tol=0.0, seed=seed).fit(users) for seed in range(STARTS)]
    users.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(users).select("userid", (F.col("prediction") + 1).cast("int").alias("segment"))


# ---------------------------------------------------------------- table jobs

def related_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags most often held together with each tag."""
    return related_tags(read_table(spark, root, "user_tags"))


def user_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight groups of users by their decayed tag scores."""
    return user_segments(decayed_tag_scores(read_table(spark, root, "user_tags")))


# ---------------------------------------------------------------- reference SQL

RELATED_TAGS_SQL = """
WITH h AS (SELECT DISTINCT userid, tagid FROM user_tags WHERE usertype = 1 AND rank > 0 AND decay IS NOT NULL),
n AS (SELECT tagid, count(*) AS users FROM h GROUP BY tagid),
p AS (SELECT a.tagid, b.tagid AS related_tagid, count(*) AS shared_users FROM h a JOIN h b ON a.userid = b.userid AND a.tagid <> b.tagid GROUP BY ALL),
s AS (SELECT p.*, shared_users / (a.users + b.users - shared_users) AS similarity
      FROM p JOIN n a ON a.tagid = p.tagid JOIN n b ON b.tagid = related_tagid)
SELECT tagid, row_number() OVER (PARTITION BY tagid ORDER BY similarity DESC, related_tagid) AS position, related_tagid, shared_users, similarity
FROM s QUALIFY position <= 10"""
