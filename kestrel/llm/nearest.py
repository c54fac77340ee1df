"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors are dealt into lists around centres that a bounded sample gives; a
query looks into as many of the nearest ones as the sample's own neighbours need. Inside a list, rotated vectors are
compared block by block of columns. After each block a hypothesis test on the
partial distance drops candidates that are surely farther away than the best
found so far, so most of them are never read to the end. Scores are exact inner
products of the original vectors.

Equal vectors are searched once, and every one of them is still found. Lists
are packed into blocks of bounded size, one for each task, and a large list is
cut into several blocks; a query goes to the blocks that hold its lists.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import read_table, saved

#: Vectors that the centres are learned from, about.
SAMPLE = 20_000
#: Most centres.
MAX_LISTS = 2_000
#: Share of the neighbours in the sample that the lists looked into have to hold, and queries to measure it with.
FOUND = 0.98
MEASURED = 1_000
#: Least number of lists that a query looks into.
MIN_PROBES = 4
#: Vectors and queries in a task, about.
BLOCK_ROWS = 8_000
#: Columns compared between two tests.
COLUMNS = 32
#: Strictness of the test: larger keeps more candidates.
SLACK = 2.1


def valid_vector(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def find_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of vectors, by alternating assignment and means."""
    random = np.random.default_rng(8)
    centres = sample[random.permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * sample @ centres.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        starts = (np.cumsum(counts) - counts)[counts > 0]
        centres[counts > 0] = np.add.reduceat(sample[order], starts) / counts[counts > 0, None]
    return centres


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Append the component that gives all vectors the same length.

    Among lifted vectors, the nearest to a query (which gets a 0 there) is the
    one with the largest inner product.
    """
    return np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))])


def lists_to_open(sample: np.ndarray, centres: np.ndarray, longest: float, wanted: int) -> int:
    """How many of the nearest lists a query needs, by where the neighbours of sampled queries lie within the sample.

    A sample is thinner than the whole table, so neighbours there are farther
    away and need more lists rather than fewer.
    """
    def far(points: np.ndarray) -> np.ndarray:
        return (centres ** 2).sum(1) - 2 * points @ centres.T

    own = far(lift(sample, longest)).argmin(1)
    asking = np.random.default_rng(10).permutation(len(sample))[:MEASURED]
    places = []
    for query in asking:
        scores = sample @ sample[query]
        scores[query] = -np.inf
        near = np.argpartition(-scores, wanted - 1)[:wanted] if len(sample) > wanted else np.arange(len(sample))
        place = np.empty(len(centres), int)
        place[far(np.append(sample[query], 0)).argsort()] = np.arange(len(centres))
        places.append(place[own[near]])
    return int(np.quantile(np.concatenate(places), FOUND)) + 1


def first_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Squared distances over the first block of columns: (query, vector)."""
    queries, vectors = queries[:, :COLUMNS], vectors[:, :COLUMNS]
    return (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T


def scan_lists(query: np.ndarray, vectors: np.ndarray, members: np.ndarray, partial: np.ndarray, wanted: int) -> np.ndarray:
    """The ``members`` that may be among the ``wanted`` nearest vectors to a query; both sides rotated.

    ``partial`` holds the members' squared distances over the first block of columns.
    """
    dims = vectors.shape[1]
    if len(members) <= 3 * wanted:
        return members
    limit, read = np.inf, min(COLUMNS, dims)
    # Covers rounding in single precision; all rotated vectors have the same length.
    margin = 1e-5 * ((vectors[0] ** 2).sum() + (query ** 2).sum())
    while read < dims:
        # The likeliest candidates so far set the distance that others have to beat.
        if len(members) > 3 * wanted:
            likely = members[np.argpartition(partial, 2 * wanted)[:2 * wanted]]
            limit = min(limit, np.partition(((vectors[likely] - query) ** 2).sum(1), wanted - 1)[wanted - 1])
        stays = partial <= limit * read / dims * (1 + SLACK / np.sqrt(read)) ** 2 + margin
        members = members[stays]
        partial = partial[stays] + ((vectors[members, read:read + COLUMNS] - query[read:read + COLUMNS]) ** 2).sum(1)
        read = min(read + COLUMNS, dims)
    return members[partial <= limit + margin]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every query, both from one table (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id. A query never finds its own id. Rows without an id, vectors
    that are null or zero or hold null or non-finite components, and vectors of
    another length than most take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & valid_vector(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = sizes.dims
    rows = rows.where(F.size("embedding") == dims).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "asks").withColumn("hash", F.xxhash64("embedding"))

    # Of equal vectors, no query can need more than the first k + 1.
    copies = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    distinct = saved(rows.select("vec_id", "hash", "embedding").distinct()
                     .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                     .groupBy("hash", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                     .select(F.col("ids")[0].alias("rep"), "ids", "embedding"), "vectors")
    asked = saved(rows.where("asks").groupBy("hash", "embedding").agg(F.min("vec_id").alias("asked")), "queries")

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    total = distinct.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    sampled = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / total.n))
    sample = sampled.select("rep", "embedding").toArrow().sort_by("rep")["embedding"].to_pylist()
    lists = min(MAX_LISTS, ceil(total.n ** 0.5), max(len(sample), 1))
    sample = np.array(sample or [[0.0] * dims])
    centres = find_centres(lift(sample, total.longest), lists)
    lists = len(centres)
    probes = min(lists, max(MIN_PROBES, lists_to_open(sample, centres, total.longest, k)))
    rotation = np.linalg.qr(np.random.default_rng(9).standard_normal((dims + 1, dims + 1)))[0]

    def closest(count: int, lifted: bool):
        @F.pandas_udf("array<int>")
        def lists_of(embedding: pd.Series) -> pd.Series:
            points = np.stack(embedding)
            points = lift(points, total.longest) if lifted else np.column_stack([points, np.zeros(len(points))])
            far = (centres ** 2).sum(1) - 2 * points @ centres.T
            return pd.Series(list(np.argpartition(far, count - 1)[:, :count].astype(np.int32)))
        return lists_of("embedding")

    listed = saved(distinct.withColumn("list", closest(1, True)[0]), "lists")
    sizes = np.zeros(lists, int)
    for row in listed.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    # A list of up to a block's size lies in one block; a larger one has blocks of its own.
    parts = np.maximum(-(-sizes // BLOCK_ROWS), 1)
    first = np.append(0, np.cumsum(np.where(parts > 1, parts * BLOCK_ROWS, sizes)))[:-1] // BLOCK_ROWS + np.cumsum(parts > 1)

    @F.pandas_udf("int")
    def block_of(list_: pd.Series, key: pd.Series) -> pd.Series:
        at = list_.to_numpy()
        return pd.Series((first[at] + key.to_numpy() % parts[at]).astype(np.int32))

    @F.pandas_udf("array<int>")
    def blocks_of(probed: pd.Series) -> pd.Series:
        return probed.map(lambda at: np.unique(np.concatenate([np.arange(first[i], first[i] + parts[i]) for i in at])))

    turns = ceil(asked.count() / BLOCK_ROWS)
    stored = listed.withColumn("block", block_of("list", F.xxhash64("rep"))).select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(max(turns, 1) - 1))).alias("turn"), "list", "rep", "ids", "embedding")
    asking = (asked.withColumn("lists", closest(probes, False)).withColumn("block", F.explode(blocks_of("lists")))
              .select("block", F.pmod(F.xxhash64("asked"), F.lit(max(turns, 1))).cast("int").alias("turn"), "asked", "lists", "embedding"))

    def scan(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        asked, reps, ids, scores = [], [], [], []
        if len(queries) and len(stored):
            plain, points = np.stack(stored["embedding"]), np.stack(queries["embedding"])
            stored_turned = (lift(plain, total.longest) @ rotation).astype(np.float32)
            turned = (np.column_stack([points, np.zeros(len(points))]) @ rotation).astype(np.float32)
            rep, own = stored["rep"].to_numpy(), stored["list"].to_numpy()
            copies = stored["ids"].to_numpy()
            for i, (name, probed, point, query) in enumerate(zip(queries["asked"], queries["lists"], points, turned)):
                if i % 64 == 0:  # one matrix product for many queries
                    heads = first_distances(turned[i:i + 64], stored_turned)
                opened = np.zeros(lists, bool)
                opened[probed] = True
                members = np.flatnonzero(opened[own])
                near = scan_lists(query, stored_turned, members, heads[i % 64][members], k + 1)
                score = (plain[near] * point).sum(1)
                best = np.lexsort((rep[near], -score))[:k + 1]
                asked += [name] * len(best)
                reps += rep[near[best]].tolist()
                ids += copies[near[best]].tolist()
                scores += score[best].tolist()
        return pd.DataFrame({"asked": asked, "rep": reps, "ids": ids, "score": scores})

    found = asking.groupBy("block", "turn").cogroup(stored.groupBy("block", "turn")).applyInPandas(
        scan, "asked long, rep long, ids array<long>, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "rep")
    near = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .groupBy("asked").agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(
                (-F.col("score")).alias("far"), i.alias("vec_id"))))).alias("near")))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "hash", "embedding").distinct()
    answers = queries.join(asked, ["hash", "embedding"]).select("query_id", "asked").join(near, "asked")
    others = F.slice(F.array_sort(F.filter("near", lambda x: x.vec_id != F.col("query_id"))), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.far")).alias("score"))


def neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
