"""Hard negatives for contrastive training, found by angular triangle filtering.

Vectors are rounded to integers, and a score is an integer inner product. Every
vector's angles to a few reference directions are stored. The angle between an
anchor and a candidate then lies between the difference and the sum of their
angles to any direction; the cosines of these bounds times both norms bound the
score. Candidates lie in windows of similar angles, and only windows whose
bounds reach scores that are still wanted are scored. Bounds are widened by more
than rounding can take, so the result equals that of scoring all pairs.

Candidates are dealt into parts and anchors into turns of bounded size, each
pair of them a task; a task passes on only its best rows for each anchor.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.nearest import find_centres
from kestrel.session import saved

#: Reference directions, and vectors that they are learned from, about.
DIRECTIONS = 12
SAMPLE = 5_000
#: Candidates and anchors in a task, about.
PART_ROWS = 20_000
TURN_ROWS = 4_000
#: Candidates in a window.
WINDOW = 64
#: Windows that are scored first, to know which scores the others have to beat.
FIRST = 4
#: Widening of a bound, as a share of the largest score that the norms allow.
MARGIN = 1e-5
#: Scores up to here are exact in double precision.
EXACT = float(1 << 53)
#: No score is larger.
WHOLE = (1 << 63) - 1


def integer_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Rows that take part, one for each id, with each component x as floor(scale * x) in ``ints``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), ints.alias("ints"), is_anchor.alias("anchor")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first.alias("first")).select("vec_id", "first.*")


class Windows:
    """Integer vectors in windows of one label and similar angles, with bounds on their scores."""

    def __init__(self, rows: pd.DataFrame) -> None:
        angles = np.stack(rows["angles"]).astype(float)
        near = angles.argmin(1)
        order = np.lexsort((angles[np.arange(len(rows)), near], near, rows["label"]))
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.ints, angles = np.stack(rows["ints"])[order], angles[order]
        norms = np.sqrt((self.ints.astype(float) ** 2).sum(1))
        # A window ends after WINDOW rows, or with its label.
        run = np.arange(len(order)) - np.searchsorted(self.labels, self.labels)
        self.starts = np.flatnonzero(run % WINDOW == 0)
        self.ends = np.append(self.starts[1:], len(order))
        self.label = self.labels[self.starts]
        self.low, self.high = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.shortest, self.longest = np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts)
        self.floats = self.ints.astype(float)
        self.top = np.abs(self.floats).max(initial=0) * self.ints.shape[1]

    def bounds(self, angles: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that a vector can have with the members of each window."""
        nearest = np.maximum(np.maximum(self.low - angles, angles - self.high), 0).max(1)
        farthest = np.minimum(np.minimum(self.high + angles, 2 * np.pi - self.low - angles).min(1), np.pi)
        margin = MARGIN * norm * self.longest + 1
        most, least = np.cos(nearest), np.cos(np.maximum(farthest, nearest))
        return (norm * least * np.where(least < 0, self.longest, self.shortest) - margin,
                norm * most * np.where(most < 0, self.shortest, self.longest) + margin)

    def scores(self, windows: np.ndarray, ints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Members of some windows, and their exact scores."""
        members = np.concatenate([np.arange(s, e) for s, e in zip(self.starts[windows], self.ends[windows])] or [np.empty(0, int)])
        if self.top * np.abs(ints.astype(float)).max() < EXACT:
            return members, (self.floats[members] @ ints.astype(float)).astype(np.int64)
        return members, self.ints[members] @ ints

    def best(self, ints: np.ndarray, angles: np.ndarray, allowed: np.ndarray, spans: np.ndarray, wanted: int, own: int) -> list:
        """Per span (least and largest score): the first ``wanted`` members of allowed windows, best first."""
        low, high = self.bounds(angles, np.sqrt((ints.astype(float) ** 2).sum()))
        found = []
        members = scores = np.empty(0, np.int64)
        opened = ~allowed
        for last in (False, True):
            reaches = ~opened & ((high[:, None] >= spans[:, 0]) & (low[:, None] <= spans[:, 1]) & (spans[:, 0] <= spans[:, 1])).any(1)
            windows = np.flatnonzero(reaches)
            if not last and len(windows) > FIRST:
                windows = windows[np.argpartition(-high[windows], FIRST)[:FIRST]]
            opened[windows] = True
            more, new = self.scores(windows, ints)
            other = self.ids[more] != own
            members, scores = np.append(members, more[other]), np.append(scores, new[other])
            order = np.lexsort((self.ids[members], -scores))
            members, scores = members[order], scores[order]
            found = [np.flatnonzero((scores >= s) & (scores <= e))[:wanted] for s, e in spans]
            for span, at in zip(spans, found):
                if len(at) == wanted:  # others have to reach the last of these
                    span[0] = scores[at[-1]]
        return [(self.ids[members[at]], scores[at]) for at in found]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. An anchor's positives are
    its ``positives`` best other rows of the same label. For each of them, the first
    ``negatives`` rows of other labels are returned whose score is ``low`` to ``high``
    per cent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller
    id. An id that repeats counts once, with its least label and vector. Rows without an id or a label, vectors that are null or hold null or
    non-finite components, and vectors of another length than most take no part.
    Scores have to fit 64 bits.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = saved(integer_vectors(vectors, is_anchor, scale), "vectors")
    sizes = rows.groupBy(F.size("ints").alias("dims")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).orderBy(
        F.desc("n"), "dims").first()
    if sizes is None or not sizes.anchors:
        return empty
    rows = rows.where(F.size("ints") == sizes.dims)
    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / sizes.n))
    sample = np.array(sampled.select("vec_id", "ints").toArrow().sort_by("vec_id")["ints"].to_pylist() or [[1] * sizes.dims], float)
    sample /= np.maximum(np.sqrt((sample ** 2).sum(1)), 1)[:, None]
    directions = find_centres(sample, min(DIRECTIONS, len(sample)))
    directions /= np.maximum(np.sqrt((directions ** 2).sum(1)), 1e-9)[:, None]

    @F.pandas_udf("array<float>")
    def angles_to_directions(ints: pd.Series) -> pd.Series:
        plain = np.stack(ints).astype(float)
        norms = np.maximum(np.sqrt((plain ** 2).sum(1)), 1e-9)
        return pd.Series(list(np.arccos(np.clip(plain @ directions.T / norms[:, None], -1, 1)).astype(np.float32)))

    parts, turns = ceil(sizes.n / PART_ROWS), ceil(sizes.anchors / TURN_ROWS)
    stored = saved(rows.withColumn("angles", angles_to_directions("ints")).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")), "angles")
    anchors = stored.where("anchor").withColumn("turn", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(turns)).cast("int")).drop("part", "anchor")
    every_turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    candidates = stored.select("part", every_turn, "vec_id", "label", "ints", "angles")

    def find_positives(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(stored):
            windows = Windows(stored)
            for anchor in asking.itertuples():
                ids, scores = windows.best(anchor.ints, anchor.angles, windows.label == anchor.label,
                                           np.array([[-WHOLE, WHOLE]]), positives, anchor.vec_id)[0]
                found += [(anchor.vec_id, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "positive_score"])

    keys = ["part", "turn", "label"]
    near = anchors.select("*", every_part).groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        find_positives, "vec_id long, positive_id long, positive_score long")
    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = saved(anchors.join(chosen, "vec_id"), "anchors")

    def find_negatives(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(stored):
            windows = Windows(stored)
            for anchor in asking.itertuples():
                scores = [p["positive_score"] for p in anchor.positives]
                spans = np.array([(-(-low * s // 100), high * s // 100) for s in scores])
                for positive, (ids, near) in zip(anchor.positives, windows.best(
                        anchor.ints, anchor.angles, windows.label != anchor.label, spans, negatives, anchor.vec_id)):
                    found += [(anchor.vec_id, positive["positive_id"], positive["positive_score"], i, s) for i, s in zip(ids.tolist(), near.tolist())]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    keys = ["part", "turn"]
    hard = paired.select("*", every_part).groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(*empty.columns)
