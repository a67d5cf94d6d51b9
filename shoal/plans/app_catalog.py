"""App store tables in the catalog: inventory and a layout for selective lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.plans.app_store import APP_TABLES
from shoal.session import run_folder
from shoal.sources.catalog import register_files
from shoal.sources.catalog import table_inventory as list_inventory
from shoal.tables import read_table


def table_inventory(spark: SparkSession, root: str, namespace: str = "app_store") -> DataFrame:
    """Register the seven app store tables in ``namespace`` and list their columns and row counts."""
    register_files(spark, namespace, {t: f"{root.rstrip('/')}/{t}.parquet" for t in APP_TABLES})
    return list_inventory(spark, namespace)


def write_clustered(df: DataFrame, path: str, keys: list[str], partitions: int) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys`` so that Parquet min/max statistics let
    selective filters on the first key skip whole files and row groups.

    Further keys split a heavily repeated first-key value over several files.
    """
    df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def top_rated_by_author(apps: DataFrame, reviews: DataFrame, author: Column, min_rating: float) -> DataFrame:
    """(app, review) pairs: apps rated at least ``min_rating`` reviewed by ``author`` (exact text)."""
    a = apps.where(F.col("rating") >= min_rating).select("id", "title", "rating")
    r = reviews.where(F.col("author") == author).select(
        F.col("app_id").alias("id"), "author", F.col("rating").alias("review_rating"), "posted_at")
    return a.join(r, "id").select("id", "title", "rating", "author", "review_rating", "posted_at")


def clustered_lookup(spark: SparkSession, root: str, author: str | None = None, min_rating: float = 5.0,
                     partitions: int | None = None) -> DataFrame:
    """Rewrite apps ordered by rating and reviews by author, then find the top-rated apps reviewed by
    ``author`` (by default the smallest author name that has such a review)."""
    apps, reviews = read_table(spark, root, "apps"), read_table(spark, root, "app_reviews")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "clustered")
    write_clustered(apps, f"{folder}/apps", ["rating", "id"], n)
    write_clustered(reviews, f"{folder}/app_reviews", ["author", "app_id", "posted_at"], n)
    apps_c, reviews_c = spark.read.parquet(f"{folder}/apps"), spark.read.parquet(f"{folder}/app_reviews")
    if author is None:
        rated = apps_c.where(F.col("rating") >= min_rating).select(F.col("id").alias("app_id"))
        target = reviews_c.join(rated, "app_id", "left_semi").agg(F.min("author")).scalar()
    else:
        target = F.lit(author)
    return top_rated_by_author(apps_c, reviews_c, target, min_rating)
