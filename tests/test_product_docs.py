import json
import os

import pytest
from pyspark.sql import functions as F

from shoal.functions import documents as d
from shoal.plans import product_docs
from shoal.sources.documents import parse_documents
from tests.conftest import assert_same_rows

CASES = [
    (product_docs.doc_count, product_docs.DOC_COUNT_SQL, False),
    (product_docs.doc_find_equal, product_docs.DOC_FIND_EQUAL_SQL, False),
    (product_docs.doc_find_range, product_docs.DOC_FIND_RANGE_SQL, False),
    (product_docs.doc_find_present, product_docs.DOC_FIND_PRESENT_SQL, True),
    (product_docs.doc_find_in, product_docs.DOC_FIND_IN_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_product_docs_match_sql(spark, data_dir, folder, job, sql, ordered):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)


def test_matching_rules(spark):
    # Made-up documents covering each shape of the brands field.
    lines = [
        '{"_id": "1", "brands": "A"}',
        '{"_id": "2", "brands": ["A", "B"]}',
        '{"_id": "3", "brands": "A, B"}',
        '{"_id": "4", "brands": null}',
        '{"_id": "5"}',
        '{"_id": "6", "brands": 7, "t": "1650000000"}',
        '{"_id": "7", "t": 1650000000}',
        'not json',
        '[1, 2]',
    ]
    docs, rejects = parse_documents(spark.createDataFrame([(x,) for x in lines], "value string"))
    doc = F.col("doc")
    hits = sorted(r[0] for r in docs.where(d.field_equals(doc, "brands", "A")).select("_id").collect())
    assert hits == ["1", "2"]
    assert sorted(r[0] for r in docs.where(d.field_in(doc, "brands", ["7"])).select("_id").collect()) == []
    assert sorted(r[0] for r in docs.where(d.field_at_least(doc, "t", 1.6e9)).select("_id").collect()) == ["7"]
    assert sorted(r[0] for r in docs.where(d.field_present(doc, "brands")).select("_id").collect()) == ["1", "2", "3", "6"]
    assert rejects.count() == 2


def test_set_field_keeps_other_fields(spark, sf001):
    out = product_docs.doc_set_field(spark, sf001, creator="someone")
    docs = {r["_id"]: json.loads(r["doc"]) for r in out.collect()}
    target = min(docs)
    raw = {r["doc_id"]: json.loads(r["doc"]) for r in spark.read.parquet(f"{sf001}/product_docs.parquet").collect()}
    assert docs[target]["creator"] == "someone"
    assert {k: v for k, v in docs[target].items() if k != "creator"} == {k: v for k, v in raw[target].items() if k != "creator"}
    changed = [k for k in docs if docs[k] != raw[k]]
    assert changed == [target]


def test_stored_documents_answer_like_raw(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_docs")
    stored = product_docs.store_documents(spark, sf001, "catalog_docs.products", "catalog_docs.rejects")
    raw = product_docs.product_documents(spark, sf001)
    assert stored.schema["doc"].dataType.simpleString() == "variant"
    assert spark.table("catalog_docs.rejects").count() == 0
    eq = {"manufacturing_places": "France", "stores": "Kornhaus"}
    fields = ["code", "creator", "product_name"]
    from tests.conftest import as_bag, spark_rows
    assert as_bag(spark_rows(product_docs.find_equal(stored, eq, fields, ["brands"]))) == \
        as_bag(spark_rows(product_docs.find_equal(raw, eq, fields, ["brands"])))
