"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.stored import Store, PassingTables, stored


def _nearest_lowest(links: DataFrame, store: Store) -> DataFrame:
    """Every node that starts a link, and the lowest node it is linked with. Stored,
    so that a join with it can split the links of a node that has very many."""
    return store(links.groupBy("a").agg(F.min("b").alias("low")))


def connected_components(links: DataFrame, store: Store = stored) -> DataFrame:
    """The lowest node that each linked node can reach.

    `links` has the node columns `a` and `b`, in any direction, repeated or not.
    Rounds of two steps hang every node's neighbours on the lowest of them,
    first the higher neighbours and then the lower ones, until each component is
    a star around its lowest node. Only tables of links move, and the number of
    rounds grows with the logarithm of the longest path. Returns `node` and
    `component` for all nodes but the lowest ones themselves, written with `store`.
    """
    with PassingTables(links.sparkSession) as passing:
        edges = passing(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        state = None
        while True:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            higher = passing(both.join(_nearest_lowest(both, passing), "a").where("b > a")
                             .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
            joined = higher.join(_nearest_lowest(higher, passing), "a")
            edges = passing(joined.select("a", F.col("low").alias("b"))
                            .union(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
            last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
            if state == last:
                return store(edges.select(F.col("a").alias("node"), F.col("b").alias("component")))
