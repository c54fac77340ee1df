"""User profile merging over one mixed-shape document collection.

``user_docs`` holds two document shapes. Profile documents carry a user id
``u`` and an array of weighted ``profile`` entries; group documents carry a
``union_id`` and the ``related_id`` array of the users they link, plus nested
``tag`` lists. Fields of the other shape are null.

``merge_profiles`` keeps, for every group and profile field, the entry with
the highest weight among the group's members and nests the winners. The
winner is chosen with a ``min`` over an ordered struct, an aggregate Spark
combines map-side, so a large group never has to be gathered whole before
the choice; only the winners (one per field) are nested.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.session import get_session, new_work_dir, read_table, saved
from kestrel.sources.documents import read_documents, write_documents


def group_members(docs: DataFrame) -> DataFrame:
    """Distinct (union_id, u) for every non-null id listed by a group document."""
    return (docs.where(F.col("union_id").isNotNull())
            .select("union_id", F.explode("related_id").alias("u"))
            .where(F.col("u").isNotNull()).distinct())


def profile_entries(docs: DataFrame) -> DataFrame:
    """One row per profile entry: _id, u and the entry's fields as stored."""
    return (docs.select("_id", "u", F.explode("profile").alias("e"))
            .select("_id", "u", "e.source_id", "e.field_id", "e.value", "e.weight"))


def membership_join(docs: DataFrame) -> DataFrame:
    """One row per group, member and profile document of that member."""
    profiles = docs.where(F.col("u").isNotNull()).select("u", F.col("_id").alias("profile_doc"))
    return group_members(docs).join(profiles, "u").select("union_id", "u", "profile_doc")


def merge_profiles(docs: DataFrame) -> DataFrame:
    """Per group: the winning entry of every profile field, sorted by field_id.

    Entries with a null field_id or weight are ignored. Ties on weight go to
    the lower user id, then the smaller value (null last), then source_id.
    """
    entries = (profile_entries(docs.where(F.col("u").isNotNull()))
               .where(F.col("field_id").isNotNull() & F.col("weight").isNotNull()))
    candidates = group_members(docs).join(entries, "u")
    order = F.struct((-F.col("weight")).alias("neg_weight"), F.col("u"),
                     F.col("value").isNull().alias("value_null"), F.col("value"),
                     F.col("source_id"))
    winners = (candidates.groupBy("union_id", "field_id").agg(F.min(order).alias("w"))
               .select("union_id", F.struct(
                   F.col("field_id"), F.col("w.value").alias("value"),
                   (-F.col("w.neg_weight")).alias("weight"), F.col("w.u").alias("u"),
                   F.col("w.source_id").alias("source_id")).alias("f")))
    return winners.groupBy("union_id").agg(F.sort_array(F.collect_list("f")).alias("fields"))


def resolve_identities(docs: DataFrame) -> DataFrame:
    """Which user ids belong to one person: all that groups connect, over any number of steps.

    One row per user id: ``u``, ``person`` (the lowest id among them) and ``users``
    (how many there are). A user without links is a person alone. Members are
    linked with the lowest one of their group, so a large group costs one link each.
    """
    members = saved(group_members(docs), "members")
    lowest = members.groupBy("union_id").agg(F.min("u").alias("b"))
    linked = connected_components(members.select("union_id", F.col("u").alias("a")).join(lowest, "union_id").select("a", "b"))
    users = docs.where(F.col("u").isNotNull()).select("u").union(members.select("u")).distinct()
    people = users.join(linked.withColumnRenamed("node", "u"), "u", "left").select("u", F.coalesce("component", "u").alias("person"))
    return people.join(people.groupBy("person").agg(F.count("*").alias("users")), "person").select("u", "person", "users")


def filter_by_nested_tags(docs: DataFrame, tag_ids: list[int]) -> DataFrame:
    """One row per nested tag id found in ``tag_ids``, repeats included."""
    tags = docs.select("_id", "union_id", F.explode("tag").alias("t"))
    return (tags.select("_id", "union_id", F.col("t.category_id").alias("category_id"),
                        F.explode("t.tag_ids").alias("tag_id"))
            .where(F.col("tag_id").isin(tag_ids)))


# ---------------------------------------------------------------- table jobs

def merge_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Merged profile per group of ``user_docs``."""
    return merge_profiles(read_table(spark, root, "user_docs"))


def resolve_identities_job(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every user id of ``user_docs``."""
    return resolve_identities(read_table(spark, root, "user_docs"))


def document_store_job(spark: SparkSession, root: str) -> DataFrame:
    """User documents saved to a document folder, then upserted on ``_id`` and loaded again: one per id."""
    docs = read_table(spark, root, "user_docs").where(F.col("_id").isNotNull())
    store = new_work_dir(spark, "documents")
    write_documents(docs, path=os.path.join(store, "first"), mode="overwrite")
    stored = read_documents(spark, path=os.path.join(store, "first"), schema=docs.schema)
    write_documents(docs, path=os.path.join(store, "second"), existing=stored)
    return read_documents(spark, path=os.path.join(store, "second"), schema=docs.schema)


def membership_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Group members joined to their profile documents."""
    return membership_join(read_table(spark, root, "user_docs"))


def filter_by_nested_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Group documents carrying tag ids 1, 2 or 3."""
    return filter_by_nested_tags(read_table(spark, root, "user_docs"), [1, 2, 3])


def unnest_profile_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Every profile entry of every document."""
    return profile_entries(read_table(spark, root, "user_docs"))


def main(argv: list[str] | None = None) -> None:
    """Merge profiles: ``python -m kestrel.plans.profiles --input DOCS --output OUT``.

    ``--input`` is a JSON-lines collection (``--format json``, schema inferred
    over both shapes) or a Parquet table. The output replaces earlier
    versions and is keyed by group id.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True)
    parser.add_argument("--format", choices=["json", "parquet"], default="parquet")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = get_session("profiles")
    docs = spark.read.json(args.input) if args.format == "json" else spark.read.parquet(args.input)
    merge_profiles(docs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- reference SQL

_MEMBERS = """
WITH m AS (SELECT DISTINCT union_id, unnest(related_id) AS u FROM user_docs WHERE union_id IS NOT NULL),
members AS (SELECT * FROM m WHERE u IS NOT NULL)
"""

MEMBERSHIP_JOIN_SQL = _MEMBERS + """
SELECT members.union_id, d.u, d._id AS profile_doc FROM members JOIN user_docs d ON d.u = members.u"""

RESOLVE_IDENTITIES_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT union_id, unnest(related_id) AS u FROM user_docs WHERE union_id IS NOT NULL),
e AS (SELECT DISTINCT a.u AS a, b.u AS b FROM m a JOIN m b USING (union_id) WHERE a.u IS NOT NULL AND b.u IS NOT NULL),
users AS (SELECT u FROM user_docs WHERE u IS NOT NULL UNION SELECT u FROM m WHERE u IS NOT NULL),
reach AS (SELECT u, u AS other FROM users UNION SELECT r.u, e.b FROM reach r JOIN e ON e.a = r.other)
SELECT u, min(other) AS person, count(*) AS users FROM reach GROUP BY u"""

MERGE_PROFILES_SQL = _MEMBERS + """,
e AS (SELECT u, unnest(profile) AS p FROM user_docs WHERE u IS NOT NULL),
c AS (SELECT union_id, e.u, p.source_id, p.field_id, p.value, p.weight
      FROM members JOIN e ON e.u = members.u WHERE p.field_id IS NOT NULL AND p.weight IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY union_id, field_id
                ORDER BY weight DESC, u, value ASC NULLS LAST, source_id ASC NULLS FIRST) AS rn FROM c)
SELECT union_id, list({'field_id': field_id, 'value': value, 'weight': weight, 'u': u, 'source_id': source_id}
                      ORDER BY field_id) AS fields
FROM r WHERE rn = 1 GROUP BY union_id"""

FILTER_BY_NESTED_TAGS_SQL = """
WITH t AS (SELECT _id, union_id, unnest(tag) AS t FROM user_docs),
i AS (SELECT _id, union_id, t.category_id AS category_id, unnest(t.tag_ids) AS tag_id FROM t)
SELECT * FROM i WHERE tag_id IN (1, 2, 3)"""

UNNEST_PROFILE_FIELDS_SQL = """
WITH e AS (SELECT _id, u, unnest(profile) AS p FROM user_docs)
SELECT _id, u, p.source_id, p.field_id, p.value, p.weight FROM e"""
