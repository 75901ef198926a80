"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import Rounds


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour b of a node a with the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("of"), F.least("a", "low").alias("low")
    )
    joined = links.join(smallest, F.col("a") == F.col("of"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select(F.col("of").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of `links` (a, b: whole numbers) the smallest node reachable from it: node, root.

    Alternates two steps until nothing changes (Kiveris and others, 2014): larger neighbours are
    hung on a node's smallest neighbour, then smaller ones are.  Each step keeps components whole
    and their number of links bounded, and long chains shrink by half or more.  Links of a node with
    itself are ignored, repeated links count once, and an empty table gives an empty one.
    """
    rounds = Rounds(links.sparkSession, "components")
    links = rounds.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        hung = _to_smallest(_both_ways(links), larger_only=True).where("a <> b").distinct()
        links = rounds.write(_to_smallest(hung, larger_only=False).where("a > b").distinct())
