"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``: long) to the smallest node it is connected with.

    Returns ``node`` and ``component``; a node linked only with itself has no row.
    In each step every node joins the neighbour that a hash puts first, which
    merges a constant share of all nodes; the links between merged nodes go on
    to the next step. Nothing is collected, and a node with many links is
    combined before it is shuffled.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        def rank(node: str):
            return F.struct(F.xxhash64(F.lit(len(steps)), node).alias("h"), F.col(node).alias("node"))

        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
                     .select("node", F.least("best", rank("node")).node.alias("parent")), "step")
        ends = [step.select(F.col("node").alias(c), F.col("parent").alias(f"p{c}")) for c in ("a", "b")]
        edges = saved(edges.join(ends[0], "a").join(ends[1], "b").where("pa <> pb")
                      .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        roots = roots.join(onward, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
    roots = saved(roots, "roots")
    least = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(least, "parent").select("node", "component")
