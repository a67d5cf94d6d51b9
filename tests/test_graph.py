import os

import pytest
from pyspark.sql import functions as F

from shoal.operators.graph import detach_delete, graph_nodes, has_neighbours, hop, with_label
from shoal.plans import graph
from tests.conftest import assert_same_rows

CASES = [
    (graph.build_rental_graph, graph.BUILD_RENTAL_GRAPH_SQL, False),
    (graph.graph_label_counts, graph.GRAPH_LABEL_COUNTS_SQL, False),
    (graph.graph_node_filter, graph.GRAPH_NODE_FILTER_SQL, False),
    (graph.graph_one_hop, graph.GRAPH_ONE_HOP_SQL, True),
    (graph.graph_two_hop, graph.GRAPH_TWO_HOP_SQL, True),
    (graph.graph_has_all, graph.GRAPH_HAS_ALL_SQL, True),
    (graph.graph_neighborhood_filter, graph.GRAPH_NEIGHBORHOOD_FILTER_SQL, True),
    (graph.graph_degree_top_k, graph.GRAPH_DEGREE_TOP_K_SQL, False),
    (graph.graph_detach_delete, graph.GRAPH_DETACH_DELETE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_matches_sql(spark, data_dir, folder, job, sql, ordered):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)


def test_existence_test_never_multiplies(spark):
    # Made-up graph: listing 10 has both amenities and two reviews by one user; listing 11 has one amenity.
    raw = spark.createDataFrame([
        (1, ["User"], '{"user_id": "u1", "name": "Ann"}'),
        (2, ["Review"], '{}'), (3, ["Review"], '{}'), (4, ["Review"], '{}'),
        (10, ["Listing"], '{"listing_id": "l10"}'), (11, ["Listing"], '{"listing_id": "l11"}'),
        (20, ["Amenity"], '{"name": "Washer"}'), (21, ["Amenity"], '{"name": "Dryer"}'),
        (22, ["Amenity"], '{"name": "Washer"}'),
    ], "node_id bigint, labels array<string>, props string")
    edges = spark.createDataFrame([
        (100, 1, 2, "WROTE"), (101, 1, 3, "WROTE"), (102, 1, 4, "WROTE"),
        (103, 2, 10, "REVIEWS"), (104, 3, 10, "REVIEWS"), (105, 4, 11, "REVIEWS"),
        (106, 10, 20, "HAS"), (107, 10, 21, "HAS"), (108, 10, 22, "HAS"), (109, 11, 20, "HAS"),
    ], "edge_id bigint, src bigint, dst bigint, rel_type string")
    nodes = graph_nodes(raw)
    paths = graph.reviewer_paths(nodes, edges)
    amen = with_label(nodes, "Amenity")
    name = F.try_variant_get(F.col("props"), "$.name", "string")
    kept = has_neighbours(paths, "l_id", edges, [amen.where(name == "Washer"), amen.where(name == "Dryer")], "HAS")
    assert kept.count() == 2
    left_nodes, left_edges = detach_delete(nodes, edges, F.col("node_id") == 10)
    assert left_nodes.count() == 8 and sorted(r[0] for r in left_edges.select("edge_id").collect()) == [100, 101, 102, 105, 109]
    assert hop(with_label(nodes, "User").select(F.col("node_id").alias("u")), "u", edges,
               nodes.select(F.col("node_id").alias("r")), "r", "WROTE").count() == 3


def test_scan_returns_at_most_n_distinct_edges(spark, sf001):
    out = graph.graph_scan(spark, sf001, n=10)
    assert out.count() == 10 and out.select("edge_id").distinct().count() == 10


def test_store_graph_and_detach_delete(spark, data_dir):
    from tests.conftest import duckdb_rows
    root = os.path.join(data_dir, "odd")
    report = graph.store_graph(spark, root, "rental").first()
    n_nodes = duckdb_rows("SELECT count(*) FROM rental_nodes", root)[0][0]
    dangling = duckdb_rows("""SELECT count(*) FROM rental_edges WHERE src NOT IN (SELECT node_id FROM rental_nodes)
        OR dst NOT IN (SELECT node_id FROM rental_nodes)""", root)[0][0]
    n_edges = duckdb_rows("SELECT count(*) FROM rental_edges", root)[0][0]
    assert (report["nodes"], report["edges"], report["dangling_edges"]) == (n_nodes, n_edges - dangling, dangling)
    amenity = F.array_contains("labels", "Amenity")
    left = graph.detach_delete_stored(spark, "rental", amenity).first()
    n_amen = duckdb_rows("SELECT count(*) FROM rental_nodes WHERE list_contains(labels, 'Amenity')", root)[0][0]
    n_has = duckdb_rows("SELECT count(*) FROM rental_edges WHERE rel_type = 'HAS'", root)[0][0]
    assert left["nodes"] == n_nodes - n_amen and left["edges"] == n_edges - dangling - n_has
    everything = graph.detach_delete_stored(spark, "rental", F.lit(True)).first()
    assert (everything["nodes"], everything["edges"]) == (0, 0)
