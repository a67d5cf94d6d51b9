"""Finds on stored documents: the same rows as on parsed text, with filters that reach the scan."""

import json

import pytest

from shoal.plans import product_docs
from shoal.sources.documents import parse_documents
from shoal.sources.search_columns import frequent_fields, with_search_columns
from tests.conftest import plan_text

# Made-up documents with each kind of value in the searched fields.
DOCS = [{"_id": "a", "brands": "Oak", "t": 5}, {"_id": "b", "brands": ["Elm", "Oak"], "t": "9"}, {"_id": "c", "brands": None, "t": 9.5},
        {"_id": "d", "t": [9]}, {"_id": "e", "brands": "oak", "t": -1}, {"_id": "f", "brands": {"x": "Oak"}}, {"_id": "g", "brands": 7, "odd name": 1}]


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_documents(spark.createDataFrame([(json.dumps(d),) for d in DOCS], "value string"))[0]


def test_only_frequent_fields_get_columns(parsed):
    assert frequent_fields(parsed, 0.5) == ["_id", "brands", "t"]
    assert frequent_fields(parsed.limit(0)) == []


def test_same_documents_with_and_without_search_columns(parsed):
    searched = with_search_columns(parsed, ["brands", "t"])
    for docs in (parsed, searched):
        assert {r["_id"] for r in product_docs.find_brands(docs, ["Oak", "Ash"]).collect()} == {"a", "b"}
        assert {r["_id"] for r in product_docs.find_at_least(docs, "t", 5).collect()} == {"a", "c"}
        assert {r["_id"] for r in product_docs.find_equal(docs, {"brands": "oak"}, []).collect()} == {"e"}


def test_filters_reach_the_scan_of_stored_documents(spark, sf001):
    stored = product_docs.store_documents(spark, sf001, "searched_products", "searched_rejects")
    found = product_docs.find_at_least(stored, "last_modified_t", 1601856000)
    assert "GreaterThanOrEqual(last_modified_t_number" in plan_text(found)
    assert sorted(found.collect()) == sorted(product_docs.doc_find_range(spark, sf001).collect())
    branded = product_docs.find_brands(stored, ["Alpenhof"])
    assert "EqualTo(brands_text,Alpenhof)" in plan_text(branded)
    raw = product_docs.find_brands(product_docs.product_documents(spark, sf001), ["Alpenhof"])
    assert sorted(r["_id"] for r in branded.collect()) == sorted(r["_id"] for r in raw.collect())
