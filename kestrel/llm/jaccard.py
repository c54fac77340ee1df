"""N-gram Jaccard join: link documents whose sets of word shingles are similar.

Documents with the same set form a class, and only one of each class goes on.
Classes that share a band of min-hashes form a family; a pair at the threshold
shares none with a probability below ``MISS``. Inside a family the join is
exact and uses a token-group matrix: similar documents are put into groups,
each group keeps the union of its members' shingles, the overlap of a document
with that union bounds its similarity to every member, and only groups that
pass the bound are opened. A large family is cut into blocks, and each pair of
blocks is a task of its own, so no task holds an unbounded group. Links leave a
task as one label and one count per document, never as pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_text import LOWER, NOT_SPACE, add_text_columns, mix, shingle_hashes, span_hashes, text_bytes, token_spans
from kestrel.operators.components import connected_components
from kestrel.session import read_table, saved

#: Probability to overlook a pair exactly at the threshold.
MISS = 1e-7
#: Min-hashes in a band.
BAND_ROWS = 6
#: Shingles and documents in a block of a family, about.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000
#: Family members that are broadcast to the texts at most; beyond that the texts are shuffled.
MAX_BROADCAST = 1_000_000
#: Documents in a group of the token-group matrix.
GROUP = 32
#: Shingle columns multiplied at once.
_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and the offset where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = token_spans(data, offsets, NOT_SPACE)
    hashes, owner = shingle_hashes(span_hashes(data, starts, ends), first, size)
    edges = np.searchsorted(owner, np.arange(len(offsets)))
    for s, e in zip(edges[:-1].tolist(), edges[1:].tolist()):
        hashes[s:e].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two digests of each set; empty sets have 0."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((2, len(offsets) - 1), np.uint64)
    if len(full):
        at = offsets[:-1][full]
        out[0, full] = np.add.reduceat(mix(hashes), at)
        out[1, full] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), at)
    return out


def signatures(hashes: np.ndarray, offsets: np.ndarray, bands: int) -> list:
    """Per set: its size, two digests, and one key per band of min-hashes."""
    counts = np.diff(offsets)
    full = np.flatnonzero(counts)
    (d1, d2), keys = digests(hashes, offsets), np.zeros((len(counts), bands), np.uint64)
    if len(full):
        at = offsets[:-1][full]
        low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
        constants = np.random.default_rng(5).integers(0, 1 << 32, (bands * BAND_ROWS, 2), np.uint32)
        for band in range(bands):
            key = np.full(len(full), band + 1, np.uint64)
            for a, b in constants[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                # The top half of an odd multiple, with the other half of the hash folded in.
                key = mix(key + np.minimum.reduceat((low * (a | np.uint32(1))) ^ (high * (b | np.uint32(1))), at))
            keys[full, band] = key
    present = np.where(counts > 0, bands, 0)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(present)).astype(np.int32)),
                                     pa.array(keys[full].ravel().view(np.int64)))
    return [counts, d1.view(np.int64), d2.view(np.int64), lists]


def link_block(sets: list[np.ndarray], weights: np.ndarray, cross: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connected labels and weighted link counts of the documents of one task.

    ``sets`` are sorted shingle hashes. With ``cross`` (the block of each
    document, 0 or 1) only pairs between the two blocks are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets]))  # the smallest hash brings similar sets together
    groups = np.empty(n, int)
    groups[order] = np.arange(n) // GROUP
    joined, doc = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, column, found = np.unique(joined, return_inverse=True, return_counts=True)
    shared = found[column] > 1
    column, doc = (np.cumsum(found > 1) - 1)[column[shared]], doc[shared]
    by_column = np.argsort(column, kind="stable")
    column, doc = column[by_column], doc[by_column]
    n_groups = int(groups.max()) + 1
    overlap, parts = np.zeros((n, n_groups), np.float32), []
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        s, e = np.searchsorted(column, [start, start + _COLUMNS])
        holds = np.zeros((n, min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        holds[doc[s:e], column[s:e] - start] = 1
        union = np.zeros((n_groups, holds.shape[1]), np.float32)
        union[groups[doc[s:e]], column[s:e] - start] = 1
        overlap += holds @ union.T
        parts.append((doc[s:e], column[s:e] - start, holds.shape[1]))
    opens = overlap * 100 >= percent * sizes[:, None]
    linked = np.zeros((n, n), bool)
    common = np.zeros((n, n), np.float32)
    asks = np.flatnonzero(opens.sum(1) > 0)
    for docs, columns, width in parts:
        holds = np.zeros((n, width), np.float32)
        holds[docs, columns] = 1
        for g in range(n_groups):
            members = order[g * GROUP:(g + 1) * GROUP]
            queries = asks[opens[asks, g]]
            if len(queries) > 1 or len(queries) and queries[0] not in members:
                common[np.ix_(queries, members)] += holds[queries] @ holds[members].T
    np.greater_equal(common * 100, percent * (sizes[:, None] + sizes[None, :] - common), out=linked)
    np.fill_diagonal(linked, False)
    if cross is not None:
        linked &= cross[:, None] != cross[None, :]
    labels = np.full(n, -1)
    for i in range(n):
        if labels[i] < 0:
            reached = np.zeros(n, bool)
            reached[i] = True
            front = [i]
            while len(front):
                near = linked[front].any(0) & ~reached
                reached |= near
                front = np.flatnonzero(near)
            labels[reached] = i
    return labels, linked @ weights


def jaccard_classes(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Similarity classes of documents (``doc_id``, ``text``) by shingles of ``size`` words.

    Two documents link if their sets share at least ``percent`` in a hundred of
    their union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    id reachable by links) and ``n_links``. A text of fewer words has its whole
    sequence as one shingle; null texts and texts without words have none, link
    with nothing and are components of their own. Words are split at white
    space, with A-Z in lower case. Rows that repeat an id count as one document
    per distinct set, and null ids are left out.
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    signed = saved(add_text_columns(
        documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text",
        "n_shingles long, d1 long, d2 long, bands array<long>",
        lambda texts: signatures(*shingle_sets(texts, size), bands), drop_text=True), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = saved(sets, "classes")

    keys = classes.select("rep", F.posexplode("bands").alias("band", "key"))
    heads = keys.groupBy("band", "key").agg(F.min("rep").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(heads, ["band", "key"]).where("rep <> head").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    families = connected_components(near).select(F.col("node").alias("rep"), F.col("component").alias("family"))
    members = saved(families.join(classes.select("rep", "copies", "n_shingles", "d1", "d2"), "rep"), "families")

    found = saved(_family_links(documents, members, size, percent), "found")
    roots = connected_components(found.where("rep <> label").select(F.col("rep").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("rep", "d1", "d2").agg(F.sum("links").alias("links"))
    resolved = (classes.select("n_shingles", "d1", "d2", "rep", "copies")
                .join(roots.withColumnRenamed("node", "rep"), "rep", "left").join(links, ["rep", "d1", "d2"], "left")
                .select("n_shingles", "d1", "d2", F.coalesce(F.when(F.col("links") > 0, F.col("component")), "rep").alias("component_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.drop("bands").join(resolved, ["n_shingles", "d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def _family_links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Labels and link counts of the members of all families, one task group per pair of blocks."""
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))

    def pack(texts: pa.Array) -> list:
        hashes, offsets = shingle_sets(texts, size)
        return [pa.array([hashes[s:e].tobytes() for s, e in zip(offsets[:-1], offsets[1:])], pa.binary()),
                *digests(hashes, offsets).view(np.int64)]

    few = members.count() <= MAX_BROADCAST
    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), "text").join(
        F.broadcast(placed) if few else placed, "rep")
    # An id can come with several texts; only the one that belongs to the family has its digests.
    packed = add_text_columns(texts, "text", "tokens binary, t1 long, t2 long", pack, drop_text=True).where("t1 = d1 AND t2 = d2")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = packed.select("*", other).select(
        "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "block", "rep", "d1", "d2", "copies", "tokens")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["rep", "tokens"]).sort_values("rep")
        cross = None if rows["one"].iat[0] == rows["two"].iat[0] else (rows["block"] == rows["two"]).to_numpy()
        labels, links = link_block([np.frombuffer(t, np.uint64) for t in rows["tokens"]],
                                   rows["copies"].to_numpy(), cross, percent)
        reps = rows["rep"].to_numpy()
        return pd.DataFrame({"rep": reps, "d1": rows["d1"].to_numpy(), "d2": rows["d2"].to_numpy(), "label": reps[labels], "links": links.astype(np.int64)})

    return tasks.groupBy("family", "one", "two").applyInPandas(link, "rep long, d1 long, d2 long, label long, links long")


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of every similarity class, with the smallest id in it; ids may repeat or be null.

    Rows without words are classes of their own.
    """
    # Written once, so that a row has the same key in every later read.
    rows = saved(documents.withColumn("__row", F.monotonically_increasing_id()), "rows")
    linked = jaccard_classes(rows.select(F.col("__row").alias("doc_id"), "text"), size, percent).where("n_links > 0").select(
        F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(linked, "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("__row"))
    return rows.join(linked.join(first, "__row", "left_anti"), "__row", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))


def similarity_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Similarity class of every document by 3-word shingles at a similarity of 0.9."""
    return jaccard_classes(read_table(spark, root, "documents"), size=3, percent=90)
