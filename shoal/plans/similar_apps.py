"""Apps that share reviewers, for "people also reviewed" suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.plans.app_store import load
from shoal.session import cut_lineage

#: Authors who reviewed more apps than this are compared by sets of such authors, not app by app.
BUSY_AUTHOR_APPS = 300


def _first(df: DataFrame, n: int, by: list[str], *order: Column, rank: str = "rank") -> DataFrame:
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= n)


def _similarity(shared: str, own: str, other: str) -> Column:
    return F.col(shared) / (F.col(own) + F.col(other) - F.col(shared))


def _paired_through_busy_authors(reviewed: DataFrame, sizes: DataFrame, top: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``app_id, circle``; ``circle, other_circle, busy_shared``; and ``app_id, other_id, shared`` candidates.

    A circle is the exact set of busy authors who reviewed an app, named after its smallest app.
    Within a circle the apps with the fewest authors are the most similar to any outside app, so a
    few of each circle are enough for everyone whose partners share busy authors only.
    """
    marks = reviewed.groupBy("app_id").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("author")).alias("mixed"),
                                           F.sum(F.xxhash64(F.lit("sum"), "author").cast("decimal(38,0)")).alias("total"))
    names = marks.groupBy("n", "mixed", "total").agg(F.min("app_id").alias("circle"))
    circles = cut_lineage(marks.join(names, ["n", "mixed", "total"]).select("app_id", "circle"))
    authors = reviewed.withColumnRenamed("app_id", "circle").join(circles.select("circle").distinct(), "circle", "left_semi")
    overlaps = cut_lineage(authors.join(authors.withColumnRenamed("circle", "other_circle"), "author")
                           .groupBy("circle", "other_circle").agg(F.count("*").alias("busy_shared")))
    members = circles.join(sizes, "app_id")
    # One more than asked for, since an app may be on its own list.
    smallest = _first(members, top + 1, ["circle"], F.col("authors"), F.col("app_id"))
    kinds = members.select("circle", F.col("authors").alias("own")).distinct()
    offers = (kinds.join(overlaps, "circle")
              .join(smallest.select(F.col("circle").alias("other_circle"), F.col("app_id").alias("other_id"), F.col("authors").alias("other")), "other_circle")
              .withColumn("similarity", _similarity("busy_shared", "own", "other")))
    best = _first(offers, top + 1, ["circle", "own"], F.desc("similarity"), F.desc("busy_shared"), F.col("other_id"))
    candidates = (members.withColumnRenamed("authors", "own").join(best, ["circle", "own"]).where("app_id != other_id")
                  .select("app_id", "other_id", F.col("busy_shared").alias("shared")))
    return circles, overlaps, candidates


def most_similar(reviews: DataFrame, top: int = 10, busy_author_apps: int = BUSY_AUTHOR_APPS) -> DataFrame:
    """The ``top`` apps whose reviewers overlap most with each app's own, from ``reviews(app_id, author)``.

    Similarity is the number of authors of both apps over the authors of either; ties go to more
    shared authors, then to the smaller id. Repeated reviews count once, rows with a NULL are
    ignored, and apps that share no author with another have no row.

    Apps meet through their authors. An author of very many apps would pair all of them, so
    authors of more than ``busy_author_apps`` apps only pair sets of apps with the same such
    authors. The result does not depend on that limit.
    """
    reviewed = cut_lineage(reviews.select("app_id", "author").dropna().distinct())
    sizes = cut_lineage(reviewed.groupBy("app_id").agg(F.count("*").alias("authors")))
    reach = cut_lineage(reviewed.groupBy("author").agg(F.count("*").alias("apps")).where("apps > 1"))
    usual = reviewed.join(reach.where(F.col("apps") <= busy_author_apps), "author").select("author", "app_id")
    busy = cut_lineage(reviewed.join(reach.where(F.col("apps") > busy_author_apps), "author").select("app_id", "author"))
    circles, overlaps, candidates = _paired_through_busy_authors(busy, sizes, top)

    met = (usual.join(usual.withColumnRenamed("app_id", "other_id"), "author").where("app_id < other_id")
           .groupBy("app_id", "other_id").agg(F.count("*").alias("usual_shared")))
    shared = (met.join(circles, "app_id", "left")
              .join(circles.select(F.col("app_id").alias("other_id"), F.col("circle").alias("other_circle")), "other_id", "left")
              .join(overlaps, ["circle", "other_circle"], "left")
              .select("app_id", "other_id", (F.col("usual_shared") + F.coalesce("busy_shared", F.lit(0))).alias("shared")))
    both_ways = shared.withColumn("way", F.explode(F.array(
        F.struct("app_id", "other_id"), F.struct(F.col("other_id").alias("app_id"), F.col("app_id").alias("other_id"))))).select("way.*", "shared")
    # A candidate that also shares other authors is in both tables, there with all it shares.
    pairs = both_ways.union(candidates).groupBy("app_id", "other_id").agg(F.max("shared").alias("shared"))
    judged = (pairs.join(sizes.withColumnRenamed("authors", "own"), "app_id")
              .join(sizes.select(F.col("app_id").alias("other_id"), F.col("authors").alias("other")), "other_id")
              .withColumn("similarity", _similarity("shared", "own", "other")))
    ranked = _first(judged, top, ["app_id"], F.desc("similarity"), F.desc("shared"), F.col("other_id"))
    return ranked.select("app_id", "rank", F.col("other_id").alias("other_app_id"), F.col("shared").alias("shared_authors"), "similarity")


def similar_apps(spark: SparkSession, root: str) -> DataFrame:
    """The ten most similar apps of each app of the app store, by shared reviewers."""
    apps, reviews = load(spark, root, "apps", "app_reviews")
    return most_similar(reviews.join(apps.select(F.col("id").alias("app_id")), "app_id", "left_semi"))


SIMILAR_APPS_SQL = """
WITH reviewed AS (
  SELECT DISTINCT app_id, author FROM app_reviews WHERE author IS NOT NULL AND app_id IN (SELECT id FROM apps)
), sizes AS (
  SELECT app_id, count(*) AS authors FROM reviewed GROUP BY app_id
), pairs AS (
  SELECT a.app_id, b.app_id AS other_app_id, count(*) AS shared_authors
  FROM reviewed a JOIN reviewed b ON a.author = b.author AND a.app_id <> b.app_id GROUP BY ALL
), judged AS (
  SELECT p.*, shared_authors / (s.authors + o.authors - shared_authors) AS similarity
  FROM pairs p JOIN sizes s ON s.app_id = p.app_id JOIN sizes o ON o.app_id = p.other_app_id
)
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, shared_authors DESC, other_app_id) AS rank,
  other_app_id, shared_authors, similarity
FROM judged QUALIFY rank <= 10
"""
