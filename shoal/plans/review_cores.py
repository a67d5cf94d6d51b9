"""Tightly knit groups of reviewers and listings, a first sign of arranged reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.cores import core_numbers
from shoal.tables import read_table


def reviewer_listing_pairs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``user, listing`` for each review that a user wrote of a listing."""

    def labelled(label: str, column: str) -> DataFrame:
        return nodes.where(F.array_contains("labels", label)).select(F.col("node_id").alias(column))

    wrote = edges.where(F.col("rel_type") == "WROTE").select(F.col("src").alias("user"), F.col("dst").alias("review"))
    reviews = edges.where(F.col("rel_type") == "REVIEWS").select(F.col("src").alias("review"), F.col("dst").alias("listing"))
    pairs = wrote.distinct().join(labelled("Review", "review"), "review", "left_semi").join(reviews.distinct(), "review")
    return pairs.join(labelled("User", "user"), "user", "left_semi").join(labelled("Listing", "listing"), "listing", "left_semi").select("user", "listing")


def find_review_cores(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours and core number of every user and listing that a review joins, with the node's labels.

    Users and listings with a high core have all reviewed, or been reviewed by, many of the same ones.
    """
    nodes, edges = read_table(spark, root, "rental_nodes"), read_table(spark, root, "rental_edges")
    cores = core_numbers(reviewer_listing_pairs(nodes, edges))
    labels = nodes.select("node_id", F.array_sort(F.array_distinct("labels")).alias("labels")).distinct()
    return labels.join(cores, F.col("node_id") == F.col("node")).select("node_id", "labels", "neighbours", "core")
