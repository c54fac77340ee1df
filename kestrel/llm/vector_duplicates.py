"""Near-duplicate vectors by product quantisation.

Unit vectors lie in lists around coarse centres. What remains after the centre is
cut into subspaces, and each part is stored as the number of its nearest code.
The distances of a query to all codes make a table, so its distance to a stored
vector is a sum of table entries; vectors that may be near enough are compared
exactly.

No link is lost. Of two vectors nearer to each other than the greatest distance
of a link, at least one lies within half of it from the border between their
lists, and every vector is compared with all lists whose border is that near. A
stored vector also keeps the error of its codes, which the table distance
allows for.

Equal vectors of one label are compared once. Lists are packed into blocks of
bounded size, one for each label and task; links leave a task as one label and
one count for each vector, never as pairs.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.nearest import find_centres, valid_vector
from kestrel.operators.components import connected_components
from kestrel.session import read_table, saved

#: Vectors that centres and codes are learned from, about.
SAMPLE = 10_000
#: Most lists, subspaces of a vector, and codes in each.
MAX_LISTS = 1_000
SUBSPACES = 8
CODES = 256
#: Vectors of one label in a block, about.
BLOCK_ROWS = 6_000
#: Queries whose distance tables are held at once.
QUERIES = 256
#: Covers rounding of distances between unit vectors in single precision.
MARGIN = 1e-4


class Quantiser:
    """Coarse centres, and codes for what remains in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.centres = find_centres(sample, lists)
        rest = sample - self.centres[self.distances(sample).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codes = [find_centres(rest[:, part], min(CODES, len(sample)), rounds=5) for part in self.parts]

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances to the coarse centres."""
        return np.maximum((points ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * points @ self.centres.T, 0)

    def near_lists(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The list of each point, and which lists have their border with that one within ``reach``."""
        far = self.distances(points)
        own = far.argmin(1)
        between = np.sqrt(((self.centres[:, None] - self.centres) ** 2).sum(2))
        border = far - far[np.arange(len(points)), own][:, None]
        return own, border <= 2 * (reach + MARGIN) * between[own] + MARGIN

    def encode(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each point, and the distance between the point and what they stand for."""
        rest, codes, error = points - self.centres[own], [], np.zeros(len(points))
        for part, known in zip(self.parts, self.codes):
            far = (known ** 2).sum(1) - 2 * rest[:, part] @ known.T
            codes.append(far.argmin(1).astype(np.uint8))
            error += ((rest[:, part] - known[codes[-1]]) ** 2).sum(1)
        return np.stack(codes, 1), np.sqrt(error)

    def table_distances(self, queries: np.ndarray, own: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances (stored vector, query) from one table for each subspace.

        |q - c - r|² = |q - c|² + |r|² - 2 (q - c)·r splits into a part for each list and code.
        """
        found = self.distances(queries).T.astype(np.float32)[own]
        for at, (part, known) in enumerate(zip(self.parts, self.codes)):
            found += (-2 * known @ queries[:, part].T).astype(np.float32)[codes[:, at]]
            found += ((known ** 2).sum(1)[codes[:, at]] + 2 * (self.centres[own][:, part] * known[codes[:, at]]).sum(1)).astype(np.float32)[:, None]
        return found


def _components(linked: np.ndarray, stored: np.ndarray, asking: np.ndarray) -> pd.DataFrame:
    """Smallest id connected with each linked vector; ``linked`` has a row for each stored one, a column for each query."""
    left, found = linked.any(1), []
    for start in np.flatnonzero(left):
        if left[start]:
            rows, columns, front = np.zeros(len(stored), bool), np.zeros(len(asking), bool), np.array([start])
            while len(front):
                rows[front] = True
                new = linked[front].any(0) & ~columns
                columns |= new
                front = np.flatnonzero(linked[:, new].any(1) & ~rows)
            left &= ~rows
            ids = np.union1d(stored[rows], asking[columns])
            found.append(pd.DataFrame({"rep": ids, "root": ids[0], "links": 0}))
    return pd.concat(found) if found else pd.DataFrame({"rep": [], "root": [], "links": []}, dtype=np.int64)


def vector_classes(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Classes of vectors (``vec_id``, ``embedding``, ``label``) linked by a cosine of at least ``cosine``.

    Only vectors of the same label link. Returns one row for each row with an id:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable by links, itself included) and ``kept``, true for one vector of each
    class. Rows without a label, vectors that are null or zero or hold null or
    non-finite components, and vectors of another length than most link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
        F.xxhash64("embedding").alias("d1"), F.xxhash64(F.lit(1), "embedding").alias("d2"))
    valid = rows.where(F.col("label").isNotNull() & valid_vector(F.col("embedding")))
    sizes = valid.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = sizes.dims if sizes else 1
    distinct = saved(_unit_vectors(valid.where(F.size("embedding") == dims)), "vectors")

    found = saved(_links(distinct, dims, cosine), "found")
    roots = connected_components(found.where("rep <> root").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (distinct.select("label", "d1", "d2", "rep", "copies").join(links, "rep", "left")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .select("label", "d1", "d2", F.coalesce("component", "rep").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(classes, ["label", "d1", "d2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _unit_vectors(valid: DataFrame) -> DataFrame:
    """One row for equal vectors of a label: their smallest id (``rep``), how many ``copies`` there are, and the ``unit`` vector.

    The length is a value of its own from the merging on. As part of the division it would be summed anew for each component.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    merged = valid.withColumn("length", length).groupBy("label", "d1", "d2").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("length").alias("length"))
    return merged.withColumn("unit", F.transform("embedding", lambda x: x.cast("double") / F.col("length"))).drop("embedding", "length")


def _links(distinct: DataFrame, dims: int, cosine: float) -> DataFrame:
    """Task by task, the smallest id connected with each vector (``rep``, ``root``) and its ``links``, copies included."""
    total = distinct.count()
    sampled = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / max(total, 1)))
    sample = np.array(sampled.select("rep", "unit").toArrow().sort_by("rep")["unit"].to_pylist() or [[1.0] * dims])
    quantiser = Quantiser(sample, min(MAX_LISTS, ceil(total ** 0.5 / 4) + 1, len(sample)))
    reach = sqrt(max(2 - 2 * cosine, 0))  # between unit vectors with this cosine

    @F.pandas_udf("list int, near array<int>, codes binary, error double")
    def coded(unit: pd.Series) -> pd.DataFrame:
        points = np.stack(unit)
        own, near = quantiser.near_lists(points, reach / 2)
        codes, error = quantiser.encode(points, own)
        return pd.DataFrame({"list": own, "near": [np.flatnonzero(n) for n in near], "codes": [c.tobytes() for c in codes], "error": error})

    listed = saved(distinct.select("label", "rep", "copies", "unit", coded("unit").alias("coded")).select(
        "label", "rep", "copies", "unit", "coded.*"), "lists")
    largest = np.zeros(len(quantiser.centres), int)
    for row in listed.groupBy("list", "label").count().groupBy("list").agg(F.max("count").alias("n")).collect():  # one row per list
        largest[row.list] = row.n
    # A list of up to a block's size lies in one block; a larger one has blocks of its own.
    parts = np.maximum(-(-largest // BLOCK_ROWS), 1)
    first = np.append(0, np.cumsum(np.where(parts > 1, parts * BLOCK_ROWS, largest)))[:-1] // BLOCK_ROWS + np.cumsum(parts > 1)

    @F.pandas_udf("int")
    def block_of(list_: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series((first[list_] + key.to_numpy() % parts[list_]).astype(np.int32))

    @F.pandas_udf("array<int>")
    def blocks_of(near: pd.Series) -> pd.Series:
        return near.map(lambda lists: np.unique(np.concatenate([np.arange(first[i], first[i] + parts[i]) for i in lists])))

    stored = listed.withColumn("block", block_of("list", F.xxhash64("rep")))
    # A label's queries of one block are spread over tasks as well. New names keep the two sides apart.
    asking = listed.select(*(F.col(c).alias(c) for c in ("label", "rep", "copies", "unit", "list", "near")),
                           F.explode(blocks_of("near")).alias("block"))
    turns = asking.groupBy("label", "block").agg(F.ceil(F.count("*") / (2 * BLOCK_ROWS)).cast("int").alias("turns"))
    asking = asking.join(turns, ["label", "block"]).withColumn("turn", F.pmod(F.xxhash64("rep", F.lit(2)), "turns").cast("int")).drop("turns")
    stored = stored.join(turns, ["label", "block"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns")

    def compare(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(stored):
            return _components(np.zeros((0, 0), bool), np.empty(0), np.empty(0))
        points, units = np.stack(asking["unit"]), np.stack(stored["unit"])
        codes, own = np.stack([np.frombuffer(c, np.uint8) for c in stored["codes"]]), stored["list"].to_numpy()
        limit = ((reach + stored["error"].to_numpy()) ** 2 + MARGIN).astype(np.float32)[:, None]
        reps, names = stored["rep"].to_numpy(), asking["rep"].to_numpy()
        weights, copies = stored["copies"].to_numpy(), asking["copies"].to_numpy()
        opened, visits = (np.zeros((len(rows), len(largest)), bool) for rows in (asking, stored))
        for mask, rows in ((opened, asking), (visits, stored)):
            mask[np.repeat(np.arange(len(rows)), rows["near"].str.len()), np.concatenate(rows["near"].to_numpy())] = True
        linked = np.zeros((len(stored), len(asking)), bool)
        back = np.zeros(len(stored), np.int64)
        for start in range(0, len(asking), QUERIES):
            part = slice(start, start + QUERIES)
            near = quantiser.table_distances(points[part], own, codes) <= limit
            near &= opened[part].T[own] & (reps[:, None] != names[part])
            members = np.flatnonzero(near.any(1))
            exact = near[members] & (units[members] @ points[part].T >= cosine)
            linked[members, part] = exact
            # A stored vector that never looks into the query's list counts the link here.
            back[members] += (exact & ~visits[members][:, asking["list"].to_numpy()[part]]) @ copies[part]
        counts = pd.DataFrame({"rep": np.append(names, reps), "links": np.append(weights @ linked, back)})
        counts = counts[counts["links"] > 0].assign(root=lambda rows: rows["rep"])
        return pd.concat([_components(linked, reps, names), counts[["rep", "root", "links"]]])

    keys = ["label", "block", "turn"]
    return asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, "rep long, root long, links long")


def vector_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate vectors of every label."""
    return vector_classes(read_table(spark, root, "embeddings"))
