"""Core numbers against peeling nodes off one by one."""

import random

import pytest

from shoal.operators import cores
from shoal.operators.cores import core_numbers
from shoal.plans.review_cores import find_review_cores, reviewer_listing_pairs
from shoal.session import cut_lineage
from shoal.tables import read_table
from tests.conftest import plan_text


def peeled(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    left, core, k = {n: set(m) for n, m in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return {n: (len(m), core[n]) for n, m in near.items()}


@pytest.mark.parametrize("edges", [
    [], [(1, 1), (None, 2)], [(1, 2), (2, 1), (1, 2), (2, 3)], [(0, i) for i in range(1, 40)] + [(1, 2), (2, 3), (1, 3)],
    [(random.Random(i).randrange(25), random.Random(-i - 1).randrange(25, 60)) for i in range(250)]])
def test_equal_to_peeling(spark, edges):
    found = core_numbers(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: (r["neighbours"], r["core"]) for r in found} == peeled(edges)


def test_rounds_send_no_values_through_the_driver(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(cores, "cut_lineage", lambda df: plans.append(plan_text(df)) or cut_lineage(df))
    core_numbers(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "a long, b long"))
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_rental_graph(spark, sf0001):
    pairs = reviewer_listing_pairs(read_table(spark, sf0001, "rental_nodes"), read_table(spark, sf0001, "rental_edges"))
    found = find_review_cores(spark, sf0001).collect()
    assert {r["node_id"]: (r["neighbours"], r["core"]) for r in found} == peeled([tuple(r) for r in pairs.collect()])
    assert found and all({"User", "Listing"} & set(r["labels"]) for r in found)
