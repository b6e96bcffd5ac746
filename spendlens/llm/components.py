"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import saved


def _least(links: DataFrame) -> DataFrame:
    """For each node `a`, the least of itself and all nodes `b` linked to it."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Nodes of the links (`a`, `b`) with the least node of their component, as `node` and `component`.

    Links are hung over to ever smaller nodes until every component is a star around its
    least node. Each turn joins a node's links with one row for the node, so neither a hub
    nor a large component is gathered in one place. Links of a node to itself and links
    with a null don't count.
    """
    state = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.distinct()
        inward = outward.join(_least(outward), "a")
        inward = inward.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(inward.select("a", F.col("least").alias("b")))
        state = saved(inward.where("a != b").distinct(), "links")
        now = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("mark")).first()
        if now == mark:
            break
        mark = now
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
