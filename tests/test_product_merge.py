"""Merged products on made-up documents and on the product collection."""

import datetime as dt

from shoal.plans.product_merge import merge_duplicate_products, merge_products
from shoal.plans.product_tables import product_tables
from shoal.tables import read_table

SCHEMA = ("doc_id string, code string, product_name string, brands array<string>, categories array<string>, "
          "countries array<string>, modified_at timestamp_ntz")


def day(n):
    return dt.datetime(2020, 1, n)


def test_matches_join_groups_through_other_products(spark):
    rows = [("a", "1", "Oat Milk", ["Oak"], ["x"], [], day(1)), ("b", "2", " oat milk ", ["OAK", "Elm"], ["x", "y"], ["FR"], day(3)),
            ("c", "3", "OAT MILK", ["elm "], [], ["fr"], day(3)), ("d", "4", "Oat Milk", ["Ash"], [], [], None),
            ("e", "5", None, ["Oak"], [], [], None), ("f", "6", None, ["Oak"], [], [], None), ("g", "7", "Oat Milk", [], [], [], day(9)),
            ("h", "8", " ", ["Oak"], [], [], None)]
    merged, crosswalk = merge_products(spark.createDataFrame(rows, SCHEMA))
    found = {r["doc_id"]: (r["members"], r["code"], sorted(r["brands"]), sorted(r["categories"]), sorted(r["countries"])) for r in merged.collect()}
    assert found.pop("b") == (3, "2", ["Elm", "OAK", "Oak", "elm "], ["x", "y"], ["FR", "fr"])
    assert {k: v[0] for k, v in found.items()} == dict.fromkeys("defgh", 1)
    assert {tuple(r) for r in crosswalk.collect()} == {("a", "b"), ("b", "b"), ("c", "b"), *((k, k) for k in "defgh")}
    assert merge_products(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_equal_to_merging_plainly(spark, sf001):
    products = product_tables(read_table(spark, sf001, "product_docs"))["products"].collect()
    group = {r["doc_id"]: r["doc_id"] for r in products}
    by_key = {}
    for r in products:
        for brand in r["brands"] if (r["product_name"] or "").strip() else []:
            by_key.setdefault((r["product_name"].strip().lower(), brand.strip().lower()), []).append(r["doc_id"])
    for ids in by_key.values():
        old = {group[i] for i in ids}
        group = {i: min(old) if g in old else g for i, g in group.items()}
    sizes = sorted(list(group.values()).count(g) for g in set(group.values()))
    assert sizes[-1] > 1
    assert sorted(r["members"] for r in merge_duplicate_products(spark, sf001).collect()) == sizes
