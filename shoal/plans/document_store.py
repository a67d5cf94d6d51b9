"""The app store as a document store: apps and categories with all their children.

A document store limits the size of a document, and a popular app has more reviews than fit. So each
document is stored in numbered parts. Every part repeats the document's own columns and holds up to
``PART_SIZE`` of its members: an app's plans, benefits and reviews, or a category's apps. Together
the parts of a document hold each member exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.numbering import number_rows
from shoal.plans.app_documents import with_row_ids
from shoal.plans.app_store import APP_TABLES, load
from shoal.sources.versions import store_run

PART_SIZE = 1000
APP_COLUMNS = ["url", "title", "developer", "developer_link", "icon", "rating", "reviews_count"]
#: Arrays of members and the fields of their elements.
MEMBERS = {
    "pricing_plans": "id string, title string, price double, features array<string>",
    "key_benefits": "benefit_id string, title string, description string",
    "reviews": "review_id string, author string, rating bigint, posted_at date",
    "apps": "id string, url string, title string, developer string, developer_link string, icon string, rating double, reviews_count bigint",
}


def _member(kind: str, rows: DataFrame, document_id: Column) -> DataFrame:
    """``rows`` as members of one kind; the columns of the other kinds are NULL."""
    fields = [part.split(" ")[0] for part in MEMBERS[kind].split(", ")]
    return rows.select(document_id.alias("document_id"), *[
        (F.struct(*fields) if name == kind else F.lit(None)).cast(f"struct<{', '.join(f.replace(' ', ':', 1) for f in ddl.split(', '))}>").alias(name)
        for name, ddl in MEMBERS.items()])


def deal_in_parts(documents: DataFrame, members: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """``documents`` with ``part`` and the arrays of members of each part.

    Members of unknown documents are dropped. All parts but a document's last are full, and a
    document without members has one part with empty arrays. No task holds more than single parts,
    however many members a document has.
    """
    known = members.join(documents.select("document_id").distinct(), "document_id", "left_semi")
    part = (F.floor(F.col("_position") / part_size) + 1).cast("int")
    parts = (number_rows(known, ["document_id"], "_position").groupBy("document_id", part.alias("part"))
             .agg(*[F.collect_list(name).alias(name) for name in MEMBERS]))
    filled = documents.join(parts, "document_id", "left")
    empty = {name: F.array().cast(parts.schema[name].dataType) for name in MEMBERS}
    return filled.select("collection", "document_id", F.coalesce("part", F.lit(1)).alias("part"), *APP_COLUMNS,
                         *[F.coalesce(name, empty[name]).alias(name) for name in MEMBERS])


def document_parts(tables: Mapping[str, DataFrame], part_size: int = PART_SIZE) -> DataFrame:
    """The parts of all app and category documents. ``tables`` are the app store's tables by name.

    A plan has the features that match both its id and its app; repeated rows stay. A category has
    each linked app once, and categories without a known app have no document.
    """
    apps = tables["apps"]
    features = tables["plan_features"].groupBy(F.col("pricing_plan_id").alias("id"), "app_id").agg(F.collect_list("feature").alias("features"))
    plans = tables["pricing_plans"].join(features, ["id", "app_id"], "left").withColumn("features", F.coalesce("features", F.array().cast("array<string>")))
    of_apps = (_member("pricing_plans", plans, F.col("app_id"))
               .unionByName(_member("key_benefits", with_row_ids(tables["key_benefits"], "benefit_id"), F.col("app_id")))
               .unionByName(_member("reviews", with_row_ids(tables["app_reviews"], "review_id"), F.col("app_id"))))
    app_documents = apps.select(F.lit("apps").alias("collection"), F.col("id").alias("document_id"), *APP_COLUMNS)

    links = tables["app_category_links"].select("category_id", F.col("app_id").alias("id")).distinct()
    linked = links.join(apps, "id")
    own = {"title": F.col("title")}
    categories = (tables["app_categories"].join(linked.select(F.col("category_id").alias("id")).distinct(), "id", "left_semi")
                  .select(F.lit("categories").alias("collection"), F.col("id").alias("document_id"),
                          *[own.get(c, F.lit(None)).cast(apps.schema[c].dataType).alias(c) for c in APP_COLUMNS]))
    return deal_in_parts(app_documents, of_apps, part_size).unionByName(
        deal_in_parts(categories, _member("apps", linked, F.col("category_id")), part_size))


def publish_document_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the document parts of the app store as table ``document_parts`` of ``store`` and return them."""
    tables = dict(zip(APP_TABLES, load(spark, root, *APP_TABLES)))
    return store_run(spark, "document-store", {"document_parts": document_parts(tables)}, store)["document_parts"]
