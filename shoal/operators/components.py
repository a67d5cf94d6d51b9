"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.session import cut_lineage


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of ids), ``component`` being the
    smallest id reachable.

    Edges with a NULL end are ignored; direction, repeated edges and self links do not matter. Each
    step links every node's larger neighbours to its smallest one, so the number of edges never
    grows and long chains shrink quickly. Every step is stored in the shared folder.
    """
    left, right = edges.columns[:2]
    stars = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes_alone = stars.where("a = b").select("a", "b")
    stars = cut_lineage(stars.where("a > b").distinct())
    before = _signature(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        least = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
        # Larger neighbours of each node go to the smallest node around it ...
        large = cut_lineage(stars.select(F.col("b").alias("node"), F.col("a").alias("other"))
                            .join(least.withColumnRenamed("a", "node"), "node").select(F.col("other").alias("a"), F.col("m").alias("b")).distinct())
        # ... then smaller neighbours do, together with the node itself.
        least = cut_lineage(large.groupBy("a").agg(F.min("b").alias("m")))
        stars = cut_lineage(large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least).distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    found = stars.union(nodes_alone).union(stars.select("b", "b"))
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
