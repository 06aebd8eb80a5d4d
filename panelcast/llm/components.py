"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) for each ``node`` of the links ``(a, b)``.

    Each round points all neighbours of a node at the smallest of them, first for the larger neighbours,
    then for the smaller ones.  Links that do not change any more are the answer.  Rounds grow with the
    logarithm of the longest chain, and nothing reaches Spark's driver but one count per round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("root"))
        large = (both.join(least, "node").filter("next > node")
                 .select(F.col("next").alias("a"), F.col("root").alias("b")).distinct())
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                 .filter("a != b").distinct())
        small = stored(small, "links")
        changed = small.join(edges, ["a", "b"], "left_anti").isEmpty() and edges.join(
            small, ["a", "b"], "left_anti").isEmpty()
        edges = small
        if changed:
            return edges.toDF("node", "component")
