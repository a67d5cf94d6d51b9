"""Market reports: app categories of the app store, and neighborhoods of the rental graph.

Both first reduce each app or listing to one row and only then group by category or neighborhood,
because a few categories and neighborhoods hold a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.graph import graph_nodes, prop_number, prop_text, with_label
from shoal.tables import read_table


def category_market_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per app category: its apps, developers, ratings, free offers, entry price and reviews.

    An app's entry price is its lowest plan price above 0. An app in several categories counts fully
    in each; repeated links and links to unknown apps add nothing. Means and medians skip NULLs.
    """
    plans = read_table(spark, root, "pricing_plans").groupBy("app_id").agg(
        F.coalesce(F.bool_or(F.col("price") == 0), F.lit(False)).alias("is_free"),
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("entry_price"))
    reviews = read_table(spark, root, "app_reviews").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    apps = (read_table(spark, root, "apps").select(F.col("id").alias("app_id"), "developer", "rating")
            .join(plans, "app_id", "left").join(reviews, "app_id", "left"))
    links = read_table(spark, root, "app_category_links").select("category_id", "app_id").distinct()
    totals = links.join(apps, "app_id").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_distinct("developer").alias("developers"),
        F.avg("rating").alias("mean_rating"),
        F.count_if("is_free").alias("free_apps"),
        F.median("entry_price").alias("median_entry_price"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).cast("double").alias("mean_review_rating"))
    categories = read_table(spark, root, "app_categories").select(F.col("id").alias("category_id"), "title")
    return categories.join(totals, "category_id", "left").select(
        "category_id", "title", *_zero("apps", "developers"), "mean_rating", *_zero("free_apps"),
        F.col("median_entry_price").cast("double").alias("median_entry_price"), *_zero("reviews"), "mean_review_rating")


def _zero(*names: str) -> list:
    """Columns with 0 in place of NULL."""
    return [F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name) for name in names]


CATEGORY_MARKET_REPORT_SQL = """
WITH linked AS (
  SELECT DISTINCT l.category_id, a.id, a.developer, a.rating
  FROM app_category_links l JOIN apps a ON a.id = l.app_id),
entry AS (
  SELECT app_id, bool_or(price = 0) AS is_free, min(price) FILTER (price > 0) AS price FROM pricing_plans GROUP BY app_id)
SELECT c.id, c.title,
  (SELECT count(*) FROM linked l WHERE l.category_id = c.id),
  (SELECT count(DISTINCT developer) FROM linked l WHERE l.category_id = c.id),
  (SELECT avg(rating) FROM linked l WHERE l.category_id = c.id),
  (SELECT count(*) FROM linked l JOIN entry e ON e.app_id = l.id WHERE l.category_id = c.id AND e.is_free),
  (SELECT median(e.price) FROM linked l JOIN entry e ON e.app_id = l.id WHERE l.category_id = c.id),
  (SELECT count(*) FROM linked l JOIN app_reviews r ON r.app_id = l.id WHERE l.category_id = c.id),
  (SELECT avg(r.rating) FROM linked l JOIN app_reviews r ON r.app_id = l.id WHERE l.category_id = c.id)
FROM app_categories c"""


def neighborhood_market_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per Neighborhood node: its listings, hosts, prices, availability, reviews and the
    amenity that most of its listings have.

    Every node counts once, however many edges lead to it. Amenity nodes of one name are one
    amenity; ties go to the smallest name. Medians and means skip missing values.
    """
    nodes = graph_nodes(read_table(spark, root, "rental_nodes"))
    edges = read_table(spark, root, "rental_edges")

    def ids(label: str, name: str) -> DataFrame:
        return with_label(nodes, label).select(F.col("node_id").alias(name))

    def links(rel_type: str, src: str, dst: str) -> DataFrame:
        return edges.where(F.col("rel_type") == rel_type).select(F.col("src").alias(src), F.col("dst").alias(dst)).distinct()

    areas = with_label(nodes, "Neighborhood").select(
        "node_id", prop_text("neighborhood_id").alias("neighborhood_id"), prop_text("name").alias("name"))
    listings = with_label(nodes, "Listing").select(
        F.col("node_id").alias("listing"), prop_number("price").alias("price"),
        prop_number("availability_365").alias("availability"))
    located = (links("IN_NEIGHBORHOOD", "listing", "node_id").join(listings, "listing")
               .join(areas.select("node_id"), "node_id", "left_semi"))
    offers = located.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("listings"), F.median("price").alias("median_price"),
        F.avg("availability").alias("mean_availability"))

    places = located.select("node_id", "listing")

    def linked_nodes(label: str, rel_type: str, count: str) -> DataFrame:
        linked = links(rel_type, "node", "listing").join(ids(label, "node"), "node", "left_semi")
        return (linked.join(places, "listing").select("node_id", "node").distinct()
                .groupBy("node_id").agg(F.count(F.lit(1)).alias(count)))

    amenities = with_label(nodes, "Amenity").select(F.col("node_id").alias("node"), prop_text("name").alias("amenity"))
    has = links("HAS", "listing", "node").join(amenities.where(F.col("amenity").isNotNull()), "node")
    top = (has.select("listing", "amenity").distinct().join(places, "listing")
           .groupBy("node_id", "amenity").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("node_id").agg(F.min_by("amenity", F.struct(-F.col("n"), "amenity")).alias("top_amenity")))

    report = areas
    for part in (offers, linked_nodes("Host", "HOSTS", "hosts"), linked_nodes("Review", "REVIEWS", "reviews"), top):
        report = report.join(part, "node_id", "left")
    return report.select("node_id", "neighborhood_id", "name", *_zero("listings", "hosts"), "median_price",
                         "mean_availability", *_zero("reviews"), "top_amenity")


NEIGHBORHOOD_MARKET_REPORT_SQL = """
WITH located AS (
  SELECT DISTINCT e.dst AS area, l.node_id AS listing, CAST(l.props->>'$.price' AS DOUBLE) AS price,
    CAST(l.props->>'$.availability_365' AS DOUBLE) AS availability
  FROM rental_edges e JOIN rental_nodes l ON l.node_id = e.src AND list_contains(l.labels, 'Listing')
  WHERE e.rel_type = 'IN_NEIGHBORHOOD'),
amenity AS (
  SELECT area, name, count(DISTINCT listing) AS n
  FROM (SELECT l.area, l.listing, a.props->>'$.name' AS name
        FROM located l JOIN rental_edges e ON e.src = l.listing AND e.rel_type = 'HAS'
        JOIN rental_nodes a ON a.node_id = e.dst AND list_contains(a.labels, 'Amenity'))
  WHERE name IS NOT NULL GROUP BY area, name)
SELECT n.node_id, n.props->>'$.neighborhood_id', n.props->>'$.name',
  (SELECT count(*) FROM located l WHERE l.area = n.node_id),
  (SELECT count(DISTINCT h.node_id) FROM located l JOIN rental_edges e ON e.dst = l.listing AND e.rel_type = 'HOSTS'
   JOIN rental_nodes h ON h.node_id = e.src AND list_contains(h.labels, 'Host') WHERE l.area = n.node_id),
  (SELECT median(price) FROM located l WHERE l.area = n.node_id),
  (SELECT avg(availability) FROM located l WHERE l.area = n.node_id),
  (SELECT count(DISTINCT r.node_id) FROM located l JOIN rental_edges e ON e.dst = l.listing AND e.rel_type = 'REVIEWS'
   JOIN rental_nodes r ON r.node_id = e.src AND list_contains(r.labels, 'Review') WHERE l.area = n.node_id),
  (SELECT name FROM amenity a WHERE a.area = n.node_id ORDER BY a.n DESC, name LIMIT 1)
FROM rental_nodes n WHERE list_contains(n.labels, 'Neighborhood')"""
