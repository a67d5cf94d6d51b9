"""Rental property graph jobs.

Node labels: Host (host_id, location), Listing (listing_id, name, property_type, price,
availability_365, bedrooms), User (user_id, name), Review (review_id, date), Amenity (name) and
Neighborhood (neighborhood_id, name). Edge types: HOSTS (Host to Listing), IN_NEIGHBORHOOD
(Listing to Neighborhood), WROTE (User to Review), REVIEWS (Review to Listing), HAS (Listing to
Amenity). Patterns are Python arguments, not query text.

Parameters left as ``None`` are chosen from the data with a scalar aggregate (the smallest id or
name that makes the pattern non-empty), so each job runs over whole tables without fixed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.graph import detach_delete, graph_nodes, has_neighbours, hop, prop_number, prop_text, with_label
from shoal.sources.catalog import ensure_namespace
from shoal.sources.sinks import replace_tables
from shoal.sources.versions import store_run
from shoal.tables import read_table

LISTING_COLUMNS = ["name", "property_type", "price", "availability_365", "listing_id"]


def load_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the rental graph."""
    return graph_nodes(read_table(spark, root, "rental_nodes")), read_table(spark, root, "rental_edges")


def _param(value, default: Column) -> Column:
    return F.lit(value) if value is not None else default


def listings(nodes: DataFrame) -> DataFrame:
    """Listing nodes with their properties as columns (``l_id`` is the node id)."""
    return with_label(nodes, "Listing").select(
        F.col("node_id").alias("l_id"),
        prop_text("name").alias("name"),
        prop_text("property_type").alias("property_type"),
        prop_number("price").alias("price"),
        prop_number("availability_365").cast("bigint").alias("availability_365"),
        prop_text("listing_id").alias("listing_id"),
        prop_number("bedrooms").alias("bedrooms"),
    )


def build_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges with end labels, dangling edges)``: every edge with the sorted label sets of both
    ends, and the edges whose src or dst is not a node."""
    ends = nodes.select("node_id", "labels")
    s = ends.select(F.col("node_id").alias("src"), F.col("labels").alias("src_labels"))
    t = ends.select(F.col("node_id").alias("dst"), F.col("labels").alias("dst_labels"))
    labelled = edges.join(s, "src").join(t, "dst").select(
        "edge_id", "rel_type", "src", "src_labels", "dst", "dst_labels")
    dangling = edges.join(labelled.select("edge_id"), "edge_id", "left_anti")
    return labelled, dangling


def build_rental_graph(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every edge joining two existing nodes, with the label sets of both ends.

    Stored as one change: ``nodes``, ``edges`` (the table returned), ``dangling_edges`` and ``node_count``.
    """
    nodes, edges = load_graph(spark, root)
    labelled, dangling = build_graph(nodes, edges)
    return store_run(spark, "rental-graph", {
        "nodes": nodes, "edges": labelled, "dangling_edges": dangling,
        "node_count": nodes.agg(F.count(F.lit(1)).alias("nodes"))}, store)["edges"]


def graph_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Node count per distinct label set, plus a row with NULL labels holding the total."""
    nodes, _ = load_graph(spark, root)
    per_set = nodes.groupBy("labels").agg(F.count(F.lit(1)).alias("node_count"))
    total = nodes.agg(F.lit(None).cast("array<string>").alias("labels"), F.count(F.lit(1)).alias("node_count"))
    return per_set.unionByName(total)


def graph_scan(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` edges with the properties of both end nodes."""
    nodes, edges = read_table(spark, root, "rental_nodes"), read_table(spark, root, "rental_edges")
    ids = nodes.select("node_id")
    joined = edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi").limit(n)
    s = nodes.select(F.col("node_id").alias("src"), F.col("props").alias("src_props"))
    t = nodes.select(F.col("node_id").alias("dst"), F.col("props").alias("dst_props"))
    return joined.join(s, "src").join(t, "dst").select("edge_id", "rel_type", "src_props", "dst_props")


def graph_node_filter(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """How many Host nodes are at ``location`` (by default the smallest host location)."""
    nodes, _ = load_graph(spark, root)
    hosts = with_label(nodes, "Host").select(prop_text("location").alias("location"))
    target = _param(location, hosts.agg(F.min("location")).scalar())
    return hosts.agg(F.count_if(F.col("location") == target).alias("host_count"))


def graph_one_hop(spark: SparkSession, root: str, host_id: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` cheapest listings reached from one host over an edge of any type."""
    nodes, edges = load_graph(spark, root)
    hosts = with_label(nodes, "Host").select(F.col("node_id").alias("h_id"), prop_text("host_id").alias("host_id"))
    paths = hop(hosts, "h_id", edges, listings(nodes), "l_id")
    target = _param(host_id, paths.agg(F.min("host_id")).scalar())
    return (paths.where(F.col("host_id") == target)
            .orderBy(F.asc_nulls_last("price"), F.asc_nulls_last("listing_id")).limit(k).select(*LISTING_COLUMNS))


def reviewer_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Paths (u:User)-[WROTE]->(r:Review)-[REVIEWS]->(l:Listing): user_id, name, r_id, l_id, listing_id."""
    users = with_label(nodes, "User").select(F.col("node_id").alias("u_id"), prop_text("user_id").alias("user_id"),
                                             prop_text("name").alias("name"))
    reviews = with_label(nodes, "Review").select(F.col("node_id").alias("r_id"))
    lst = with_label(nodes, "Listing").select(F.col("node_id").alias("l_id"), prop_text("listing_id").alias("listing_id"))
    wrote = hop(users, "u_id", edges, reviews, "r_id", "WROTE")
    return hop(wrote, "r_id", edges, lst, "l_id", "REVIEWS")


def graph_two_hop(spark: SparkSession, root: str, listing_id: str | None = None, k: int = 10) -> DataFrame:
    """The first ``k`` users (by name, user id, review node) who reviewed one listing, one row per review."""
    nodes, edges = load_graph(spark, root)
    paths = reviewer_paths(nodes, edges)
    target = _param(listing_id, paths.agg(F.min("listing_id")).scalar())
    return (paths.where(F.col("listing_id") == target)
            .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("user_id"), F.asc("r_id")).limit(k)
            .select("user_id", "name"))


def graph_has_all(spark: SparkSession, root: str, amenities: tuple[str, ...] = ("Washer", "Dryer"),
                  k: int = 10) -> DataFrame:
    """The first ``k`` reviewers of listings that have every amenity in ``amenities``."""
    nodes, edges = load_graph(spark, root)
    paths = reviewer_paths(nodes, edges)
    amenity = with_label(nodes, "Amenity")
    targets = [amenity.where(prop_text("name") == a) for a in amenities]
    kept = has_neighbours(paths, "l_id", edges, targets, "HAS")
    return (kept.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("user_id"), F.asc("r_id")).limit(k)
            .select("user_id", "name"))


def graph_neighborhood_filter(spark: SparkSession, root: str, neighborhood: str | None = None,
                              bedrooms: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` cheapest listings with ``bedrooms`` bedrooms in one neighborhood (by name)."""
    nodes, edges = load_graph(spark, root)
    hoods = with_label(nodes, "Neighborhood").select(F.col("node_id").alias("n_id"), prop_text("name").alias("n_name"))
    paths = hop(listings(nodes).where(F.col("bedrooms") == bedrooms), "l_id", edges, hoods, "n_id")
    target = _param(neighborhood, paths.agg(F.min("n_name")).scalar())
    return (paths.where(F.col("n_name") == target)
            .orderBy(F.asc_nulls_last("price"), F.asc_nulls_last("listing_id")).limit(k).select(*LISTING_COLUMNS))


def graph_degree_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Amenities by listings that have them (same names merged) and neighborhoods by listings in
    them; the top ``k`` of each by path count, ties by name."""
    nodes, edges = load_graph(spark, root)
    lst = with_label(nodes, "Listing").select(F.col("node_id").alias("l_id"))
    amen = with_label(nodes, "Amenity").select(F.col("node_id").alias("t_id"), prop_text("name").alias("name"),
                                               F.lit(None).cast("string").alias("neighborhood_id"))
    hood = with_label(nodes, "Neighborhood").select(F.col("node_id").alias("t_id"), prop_text("name").alias("name"),
                                                    prop_text("neighborhood_id").alias("neighborhood_id"))
    parts = []
    for kind, targets in (("amenity", amen), ("neighborhood", hood)):
        counted = (hop(lst, "l_id", edges, targets, "t_id").groupBy("name", "neighborhood_id")
                   .agg(F.count(F.lit(1)).alias("path_count")))
        top = counted.orderBy(F.desc("path_count"), F.asc_nulls_last("name"), F.asc_nulls_last("neighborhood_id"))
        parts.append(top.limit(k).select(F.lit(kind).alias("kind"), "name", "neighborhood_id", "path_count"))
    return parts[0].unionByName(parts[1])


def graph_detach_delete(spark: SparkSession, root: str, match: Column | None = None, store: str | None = None) -> DataFrame:
    """Edges left after removing the nodes matching ``match`` (all nodes by default) and every edge
    touching them. The remaining ``nodes`` and ``edges`` are stored as one change."""
    nodes, edges = load_graph(spark, root)
    kept_nodes, kept_edges = detach_delete(nodes, edges, F.lit(True) if match is None else match)
    return store_run(spark, "detach-delete", {"nodes": kept_nodes, "edges": kept_edges}, store)["edges"]


def store_graph(spark: SparkSession, root: str, namespace: str) -> DataFrame:
    """Store the graph as ``namespace.nodes`` (props as a variant, labels sorted) and
    ``namespace.edges`` (edges joining two existing nodes, with end labels), and
    ``namespace.dangling_edges``; returns one row: nodes, edges, dangling_edges."""
    ensure_namespace(spark, namespace)
    nodes, edges = load_graph(spark, root)
    labelled, dangling = build_graph(nodes, edges)
    replace_tables(spark, {f"{namespace}.nodes": nodes, f"{namespace}.edges": labelled,
                           f"{namespace}.dangling_edges": dangling})
    count = F.count(F.lit(1))
    return spark.table(f"{namespace}.nodes").agg(count.alias("nodes")).select(
        "nodes", spark.table(f"{namespace}.edges").agg(count).scalar().alias("edges"),
        spark.table(f"{namespace}.dangling_edges").agg(count).scalar().alias("dangling_edges"))


def detach_delete_stored(spark: SparkSession, namespace: str, match: Column) -> DataFrame:
    """Remove the nodes of ``namespace.nodes`` matching ``match`` and every edge touching them, storing
    both tables in place; returns one row: nodes and edges remaining."""
    nodes, edges = spark.table(f"{namespace}.nodes"), spark.table(f"{namespace}.edges")
    kept_nodes, kept_edges = detach_delete(nodes, edges.select("edge_id", "src", "dst", "rel_type"), match)
    kept_edges = edges.join(kept_edges.select("edge_id"), "edge_id", "left_semi")
    replace_tables(spark, {f"{namespace}.nodes": kept_nodes, f"{namespace}.edges": kept_edges})
    count = F.count(F.lit(1))
    return spark.table(f"{namespace}.nodes").agg(count.alias("nodes")).select(
        "nodes", spark.table(f"{namespace}.edges").agg(count).scalar().alias("edges"))


# Reference SQL (DuckDB).
_LISTINGS_SQL = """SELECT node_id AS l_id, json_extract_string(props, '$.name') AS name,
  json_extract_string(props, '$.property_type') AS property_type,
  CAST(json_extract(props, '$.price') AS DOUBLE) AS price,
  CAST(json_extract(props, '$.availability_365') AS BIGINT) AS availability_365,
  json_extract_string(props, '$.listing_id') AS listing_id,
  CASE WHEN json_type(props, '$.bedrooms') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(props, '$.bedrooms') AS DOUBLE) END AS bedrooms
FROM rental_nodes WHERE list_contains(labels, 'Listing')"""

BUILD_RENTAL_GRAPH_SQL = """SELECT e.edge_id, e.rel_type, e.src, list_sort(list_distinct(s.labels)) AS src_labels,
  e.dst, list_sort(list_distinct(t.labels)) AS dst_labels
FROM rental_edges e JOIN rental_nodes s ON s.node_id = e.src JOIN rental_nodes t ON t.node_id = e.dst"""

GRAPH_LABEL_COUNTS_SQL = """SELECT list_sort(list_distinct(labels)) AS labels, count(*) AS node_count
FROM rental_nodes GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM rental_nodes"""

GRAPH_NODE_FILTER_SQL = """WITH h AS (SELECT json_extract_string(props, '$.location') AS location FROM rental_nodes
  WHERE list_contains(labels, 'Host'))
SELECT count(*) FILTER (WHERE location = (SELECT min(location) FROM h)) AS host_count FROM h"""

GRAPH_ONE_HOP_SQL = f"""WITH l AS ({_LISTINGS_SQL}),
p AS (SELECT json_extract_string(h.props, '$.host_id') AS host_id, l.*
  FROM rental_nodes h JOIN rental_edges e ON e.src = h.node_id JOIN l ON l.l_id = e.dst
  WHERE list_contains(h.labels, 'Host'))
SELECT name, property_type, price, availability_365, listing_id FROM p
WHERE host_id = (SELECT min(host_id) FROM p) ORDER BY price NULLS LAST, listing_id NULLS LAST LIMIT 10"""

_REVIEWER_PATHS_SQL = """SELECT json_extract_string(u.props, '$.user_id') AS user_id,
  json_extract_string(u.props, '$.name') AS name, r.node_id AS r_id, l.node_id AS l_id,
  json_extract_string(l.props, '$.listing_id') AS listing_id
FROM rental_nodes u JOIN rental_edges w ON w.src = u.node_id AND w.rel_type = 'WROTE'
JOIN rental_nodes r ON r.node_id = w.dst JOIN rental_edges v ON v.src = r.node_id AND v.rel_type = 'REVIEWS'
JOIN rental_nodes l ON l.node_id = v.dst
WHERE list_contains(u.labels, 'User') AND list_contains(r.labels, 'Review') AND list_contains(l.labels, 'Listing')"""

GRAPH_TWO_HOP_SQL = f"""WITH p AS ({_REVIEWER_PATHS_SQL})
SELECT user_id, name FROM p WHERE listing_id = (SELECT min(listing_id) FROM p)
ORDER BY name NULLS LAST, user_id NULLS LAST, r_id LIMIT 10"""

GRAPH_HAS_ALL_SQL = f"""WITH p AS ({_REVIEWER_PATHS_SQL}),
has AS (SELECT e.src, json_extract_string(a.props, '$.name') AS amenity FROM rental_edges e
  JOIN rental_nodes a ON a.node_id = e.dst WHERE e.rel_type = 'HAS' AND list_contains(a.labels, 'Amenity'))
SELECT user_id, name FROM p
WHERE l_id IN (SELECT src FROM has WHERE amenity = 'Washer') AND l_id IN (SELECT src FROM has WHERE amenity = 'Dryer')
ORDER BY name NULLS LAST, user_id NULLS LAST, r_id LIMIT 10"""

GRAPH_NEIGHBORHOOD_FILTER_SQL = f"""WITH l AS ({_LISTINGS_SQL}),
p AS (SELECT l.*, json_extract_string(n.props, '$.name') AS n_name FROM l JOIN rental_edges e ON e.src = l.l_id
  JOIN rental_nodes n ON n.node_id = e.dst WHERE list_contains(n.labels, 'Neighborhood') AND l.bedrooms = 3)
SELECT name, property_type, price, availability_365, listing_id FROM p WHERE n_name = (SELECT min(n_name) FROM p)
ORDER BY price NULLS LAST, listing_id NULLS LAST LIMIT 5"""

GRAPH_DEGREE_TOP_K_SQL = """WITH p AS (
  SELECT t.labels, json_extract_string(t.props, '$.name') AS name,
    json_extract_string(t.props, '$.neighborhood_id') AS neighborhood_id
  FROM rental_nodes l JOIN rental_edges e ON e.src = l.node_id JOIN rental_nodes t ON t.node_id = e.dst
  WHERE list_contains(l.labels, 'Listing')),
a AS (SELECT 'amenity' AS kind, name, NULL::VARCHAR AS neighborhood_id, count(*) AS path_count FROM p
  WHERE list_contains(labels, 'Amenity') GROUP BY name ORDER BY path_count DESC, name NULLS LAST LIMIT 5),
n AS (SELECT 'neighborhood' AS kind, name, neighborhood_id, count(*) AS path_count FROM p
  WHERE list_contains(labels, 'Neighborhood') GROUP BY name, neighborhood_id
  ORDER BY path_count DESC, name NULLS LAST, neighborhood_id NULLS LAST LIMIT 5)
SELECT * FROM a UNION ALL SELECT * FROM n"""

GRAPH_DETACH_DELETE_SQL = """SELECT edge_id, src, dst, rel_type FROM rental_edges WHERE false"""
