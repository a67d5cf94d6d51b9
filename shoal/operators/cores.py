"""Core numbers: how tightly knit the part of a graph is that a node belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import cut_lineage


def core_numbers(edges: DataFrame) -> DataFrame:
    """``node, neighbours, core`` for every node of ``edges`` (two columns of ids) that has a neighbour.

    ``core`` is the largest k for which the node is in a set of nodes that each have k neighbours in
    the set. Direction, repeated edges, links of a node to itself and NULL ends do not matter.

    Every node starts with its number of neighbours. Then its value becomes the largest h for which
    h neighbours have a value of h or more, until no value changes; the values left are the core
    numbers. Neighbours are counted by value before they are ranked, so a node with very many of them
    is no single large group. Values settle in a few rounds where many paths join the nodes; a long
    chain takes a round for each pair of its nodes.
    """
    left, right = edges.columns[:2]
    ends = edges.where(F.col(left) != F.col(right)).select(F.col(left).alias("node"), F.col(right).alias("other"))
    links = cut_lineage(ends.union(ends.select("other", "node")).distinct())
    cores = cut_lineage(links.groupBy("node").agg(F.count("*").alias("neighbours")).withColumn("core", F.col("neighbours")))
    reached = Window.partitionBy("node").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        others = cores.select(F.col("node").alias("other"), F.col("core").alias("value"))
        # Merge joins: a broadcast would send all values through the driver, twice in every round.
        counted = (links.join(others.hint("merge"), "other").join(cores.hint("merge"), "node")
                   .groupBy("node", "neighbours", "core", F.least("value", "core").alias("value")).agg(F.count("*").alias("n")))
        ranked = counted.withColumn("h", F.least("value", F.sum("n").over(reached)))
        after = cut_lineage(ranked.groupBy("node", "neighbours", F.col("core").alias("before")).agg(F.max("h").alias("core")))
        cores = after.select("node", "neighbours", "core")
        if after.where("core < before").isEmpty():
            return cores
