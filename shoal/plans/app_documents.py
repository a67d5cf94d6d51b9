"""App store documents: nest relational rows into app and category documents.

Document model:

* ``apps`` (depth 1) - one document per app with its ``pricing_plans`` (each with its
  ``features``) and ``key_benefits`` embedded. An app has a handful of plans and benefits, so the
  arrays stay small.
* ``reviews`` (depth 2, under an app) - kept as a subcollection, one row per review with a stable
  ``review_id``. Reviews concentrate on a few apps; embedding them would gather a popular app's
  reviews into one row and one task.
* ``categories`` (depth 1) with their ``apps`` (depth 2) - likewise a subcollection: one row per
  distinct (category, app) pair, since a category can hold a large share of all apps.

Children are aggregated to arrays **before** the join to the parent, so each parent row meets one
pre-built array instead of a fan-out of child rows. Child rows whose app is unknown are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.numbering import number_rows
from shoal.sources.sinks import text_dump
from shoal.tables import read_table


def _empty_array_if_null(col: str, element_ddl: str):
    return F.coalesce(F.col(col), F.from_json(F.lit("[]"), f"array<{element_ddl}>"))


PLAN_DDL = "struct<id:string,title:string,price:double,features:array<string>>"
BENEFIT_DDL = "struct<title:string,description:string>"


def plan_documents(plans: DataFrame, features: DataFrame) -> DataFrame:
    """``app_id, pricing_plans``: each app's plans, every plan with the features that match both its
    id and its app (repeats kept, ``[]`` when none)."""
    feats = features.groupBy("pricing_plan_id", "app_id").agg(F.collect_list("feature").alias("features"))
    joined = plans.join(feats, (plans["id"] == feats["pricing_plan_id"]) & (plans["app_id"] == feats["app_id"]), "left")
    plan = F.struct(plans["id"].alias("id"), plans["title"].alias("title"), plans["price"].alias("price"),
                    F.coalesce(F.col("features"), F.array().cast("array<string>")).alias("features"))
    return joined.groupBy(plans["app_id"]).agg(F.collect_list(plan).alias("pricing_plans"))


BENEFIT_WITH_ID_DDL = "struct<benefit_id:string,title:string,description:string>"


def benefit_documents(benefits: DataFrame, with_ids: bool = False) -> DataFrame:
    """``app_id, key_benefits``: each app's benefits, with a stable ``benefit_id`` if asked."""
    fields = ["title", "description"]
    if with_ids:
        benefits, fields = with_row_ids(benefits, "benefit_id"), ["benefit_id", *fields]
    return benefits.groupBy("app_id").agg(F.collect_list(F.struct(*fields)).alias("key_benefits"))


def app_documents(apps: DataFrame, plans: DataFrame, features: DataFrame, benefits: DataFrame,
                  benefit_ids: bool = False) -> DataFrame:
    """One document per app with its plans (and their features) and key benefits embedded."""
    p = plan_documents(plans, features).withColumnRenamed("app_id", "_pa")
    b = benefit_documents(benefits, benefit_ids).withColumnRenamed("app_id", "_ba")
    docs = apps.join(p, apps["id"] == p["_pa"], "left").join(b, apps["id"] == b["_ba"], "left")
    return docs.select(
        "id", "title", "developer", "rating", "reviews_count",
        _empty_array_if_null("pricing_plans", PLAN_DDL).alias("pricing_plans"),
        _empty_array_if_null("key_benefits", BENEFIT_WITH_ID_DDL if benefit_ids else BENEFIT_DDL)
        .alias("key_benefits"),
    )


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add an id per row that is unique, and depends only on the rows: ``<digest>-<ordinal>``.

    ``digest`` is a SHA-256 prefix of the row's content; ``ordinal`` numbers identical rows
    0, 1, 2, ... so a rerun over the same rows, however they are stored or partitioned, yields the
    same set of (row, id) pairs.
    """
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)
    numbered = number_rows(df.withColumn("_h", content), ["_h"], "_ordinal")
    row_id = F.concat(F.substring("_h", 1, 24), F.lit("-"), F.col("_ordinal").cast("string"))
    return numbered.select(row_id.alias(id_col), *df.columns)


def review_documents(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """The ``reviews`` subcollection: reviews of known apps, each with a stable ``review_id``."""
    known = with_row_ids(reviews, "review_id").join(apps.select(F.col("id").alias("app_id")), "app_id", "left_semi")
    return known.select("review_id", "app_id", "author", "rating", "posted_at")


def category_members(categories: DataFrame, links: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per distinct (category, known app) link: the category and a copy of the app."""
    pairs = links.select("category_id", "app_id").distinct()
    a = apps.select(F.col("id").alias("app_id"), F.col("title").alias("app_title"), "developer", "rating")
    c = categories.select(F.col("id").alias("category_id"), F.col("title").alias("category_title"))
    return pairs.join(c, "category_id").join(a, "app_id").select(
        F.col("category_id").alias("id"), F.col("category_title").alias("title"), F.col("app_id"),
        "app_title", "developer", "rating")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def nest_app_documents(spark: SparkSession, root: str) -> DataFrame:
    """App documents with embedded plans, features and benefits."""
    apps, plans, features, benefits = _tables(spark, root, "apps", "pricing_plans", "plan_features", "key_benefits")
    return app_documents(apps, plans, features, benefits)


def assign_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every review row, copies included, with a unique and stable ``review_id``."""
    (reviews,) = _tables(spark, root, "app_reviews")
    return with_row_ids(reviews, "review_id")


def app_review_documents(spark: SparkSession, root: str) -> DataFrame:
    """The reviews subcollection of the app documents: reviews of known apps with stable ids."""
    apps, reviews = _tables(spark, root, "apps", "app_reviews")
    return review_documents(apps, reviews)


def nest_category_documents(spark: SparkSession, root: str) -> DataFrame:
    """The apps subcollection of every category: one row per distinct (category, known app)."""
    cats, links, apps = _tables(spark, root, "app_categories", "app_category_links", "apps")
    return category_members(cats, links, apps)


def collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """``collection, depth, documents`` for every collection of the app and category documents."""
    apps, cats, links, plans, benefits, reviews = _tables(
        spark, root, "apps", "app_categories", "app_category_links", "pricing_plans", "key_benefits", "app_reviews")
    known = apps.select(F.col("id").alias("app_id"))

    def count(df: DataFrame, name: str, depth: int) -> DataFrame:
        return df.agg(F.lit(name).alias("collection"), F.lit(depth).alias("depth"),
                      F.count(F.lit(1)).alias("documents"))

    parts = [
        count(apps, "apps", 1),
        count(category_members(cats, links, apps), "apps", 2),
        count(plans.join(known, "app_id", "left_semi"), "pricing_plans", 2),
        count(benefits.join(known, "app_id", "left_semi"), "key_benefits", 2),
        count(reviews.join(known, "app_id", "left_semi"), "reviews", 2),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("documents") > 0)


def collection_group(spark: SparkSession, root: str) -> DataFrame:
    """Documents per collection name and depth, copies under several categories counted apart."""
    return collection_counts(spark, root)


def collection_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top-level, nested and total documents of the 'apps' and 'reviews' collections."""
    counts = collection_counts(spark, root).where(F.col("collection").isin("apps", "reviews"))
    names = counts.sparkSession.createDataFrame([("apps",), ("reviews",)], "collection string")
    per = counts.groupBy("collection").agg(
        F.sum(F.when(F.col("depth") == 1, F.col("documents")).otherwise(0)).alias("top_level"),
        F.sum("documents").alias("total"))
    out = names.join(per, "collection", "left").select(
        "collection", F.coalesce("top_level", F.lit(0)).cast("bigint").alias("top_level"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
    return out.select("collection", "top_level", (F.col("total") - F.col("top_level")).alias("nested"), "total")


def collection_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-rated app documents (unrated left out), ties by id: id, title, rating."""
    docs = nest_app_documents(spark, root)
    return docs.where(F.col("rating").isNotNull()).orderBy(F.desc("rating"), F.asc("id")).limit(k).select(
        "id", "title", "rating")


def store_app_documents(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the app documents and their reviews subcollection as JSON lines under ``folder``.

    ``<folder>/apps`` holds one document per app with its plans (and features) and its benefits,
    each benefit carrying a stable ``benefit_id``; ``<folder>/reviews`` holds one document per review
    of a known app with its stable ``review_id``. Returns one row: apps, benefits, reviews written.
    """
    apps, plans, features, benefits, reviews = _tables(
        spark, root, "apps", "pricing_plans", "plan_features", "key_benefits", "app_reviews")
    docs = app_documents(apps, plans, features, benefits, benefit_ids=True)
    text_dump(docs, f"{folder}/apps")
    text_dump(review_documents(apps, reviews), f"{folder}/reviews")
    written = spark.read.json(f"{folder}/apps")
    count = F.count(F.lit(1))
    return written.agg(count.alias("apps")).select(
        "apps", written.select(F.explode("key_benefits")).agg(count).scalar().alias("benefits"),
        spark.read.json(f"{folder}/reviews").agg(count).scalar().alias("reviews"))


# Reference SQL (DuckDB).
COLLECTION_GROUP_SQL = """
SELECT 'apps' AS collection, 1 AS depth, count(*) AS documents FROM apps
UNION ALL
SELECT 'apps', 2, count(*) FROM (SELECT DISTINCT l.category_id, l.app_id FROM app_category_links l
  JOIN app_categories c ON c.id = l.category_id JOIN apps a ON a.id = l.app_id)
UNION ALL
SELECT 'pricing_plans', 2, count(*) FROM pricing_plans WHERE app_id IN (SELECT id FROM apps)
UNION ALL
SELECT 'key_benefits', 2, count(*) FROM key_benefits WHERE app_id IN (SELECT id FROM apps)
UNION ALL
SELECT 'reviews', 2, count(*) FROM app_reviews WHERE app_id IN (SELECT id FROM apps)"""

COLLECTION_TOP_K_SQL = """SELECT id, title, rating FROM apps WHERE rating IS NOT NULL
ORDER BY rating DESC, id LIMIT 10"""
