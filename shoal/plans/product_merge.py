"""Merging product documents that describe the same product.

Two products match if they have the same name and share a brand, whatever the case and blanks around
them. Products joined by matches, directly or through others, become one record. Each product is
linked only to the first one with its name and brand, so a name that thousands of documents share
makes thousands of links, not millions of pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import edge_trim
from shoal.operators.components import connected_components
from shoal.plans.product_tables import LISTS, product_tables
from shoal.session import cut_lineage
from shoal.sources.versions import store_run
from shoal.tables import read_table


def match_products(products: DataFrame) -> DataFrame:
    """``doc_id, member_of`` for every product; ``member_of`` is the smallest id of its group."""
    name = F.lower(edge_trim(F.col("product_name")))
    keys = (products.select("doc_id", name.alias("name"), F.explode("brands").alias("brand")).where(F.col("name") != "")
            .select("doc_id", "name", F.lower(edge_trim(F.col("brand"))).alias("brand")).distinct())
    first = keys.groupBy("name", "brand").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where(F.col("n") > 1)
    groups = connected_components(keys.join(first, ["name", "brand"]).select("doc_id", "first_id"))
    return products.select("doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("member_of"))


def merge_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(merged, crosswalk)``: one record per group, and ``doc_id, kept_id`` for every product.

    Id, code, name and time come from the member changed last, the smallest id among equals. The
    lists hold every entry of any member once. A group's entries are made distinct before they are
    gathered, so copies of a product add nothing to its record.
    """
    grouped = cut_lineage(products.join(match_products(products), "doc_id"))
    newest = F.struct(F.col("modified_at").isNull(), -F.unix_micros(F.col("modified_at").cast("timestamp")), "doc_id")
    kept = grouped.groupBy("member_of").agg(
        F.min_by(F.struct("doc_id", "code", "product_name", "modified_at"), newest).alias("kept"), F.count("*").alias("members"))
    entries = reduce(DataFrame.unionByName, [
        grouped.select("member_of", F.lit(name).alias("list"), F.explode(name).alias("entry")) for name in LISTS])
    lists = entries.distinct().groupBy("member_of").agg(
        *[F.collect_list(F.when(F.col("list") == name, F.col("entry"))).alias(name) for name in LISTS])
    merged = kept.join(lists, "member_of", "left").select(
        "kept.*", "members", *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in LISTS])
    crosswalk = grouped.join(kept, "member_of").select(grouped["doc_id"], F.col("kept.doc_id").alias("kept_id"))
    return merged, crosswalk


def merge_duplicate_products(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the products of ``product_docs``; stored as ``merged_products`` with ``product_crosswalk``."""
    merged, crosswalk = merge_products(product_tables(read_table(spark, root, "product_docs"))["products"])
    return store_run(spark, "merged-products", {"merged_products": merged, "product_crosswalk": crosswalk}, store)["merged_products"]
