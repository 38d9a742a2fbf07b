"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.sinks import keep_as_table


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``) can reach.

    Returns (node, root) for every node with a link. In each round every node joins the neighbour that
    comes first in an order drawn anew for the round, and links are redrawn between the joined nodes. A
    fixed share of the nodes goes in each round on average, also on long chains, so the number of rounds
    grows with the logarithm of the graph. Each round is written to ``folder``.
    """
    links = keep_as_table(spark, edges.where("a <> b").select("a", "b").distinct(), f"{folder}/links-0")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        n = len(rounds) + 1

        def drawn(node: str, turn: int = n) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        near = near.select(F.col("a").alias("node"), F.least("first", drawn("a"))["node"].alias("root"))
        near = keep_as_table(spark, near, f"{folder}/near-{n}")
        rounds.append(near)
        links = (links.join(near.toDF("a", "root_a"), "a").join(near.toDF("b", "root_b"), "b")
                 .where("root_a <> root_b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                 .distinct())
        links = keep_as_table(spark, links, f"{folder}/links-{n}")
    if not rounds:
        return links.toDF("node", "root")
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.toDF("root", "last"), "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    found = keep_as_table(spark, found, f"{folder}/found")
    smallest = found.groupBy("root").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "root").select("node", F.col("smallest").alias("root"))
