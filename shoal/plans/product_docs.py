"""Finding and editing schemaless product documents.

The collection is ``product_docs(doc_id, doc)`` with ``doc`` a JSON object whose ``_id`` equals
``doc_id``. Documents are parsed once into ``VARIANT`` values; every filter is a column
expression from ``shoal.functions.documents``, evaluated inside the scan's stage. The ``find``
functions take any documents; on a table from ``store_documents`` they skip the files and row groups
that cannot match (see ``shoal.sources.search_columns``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import documents as d
from shoal.sources.documents import parse_documents
from shoal.sources.search_columns import frequent_fields, may_have_text, may_reach, with_search_columns
from shoal.sources.sinks import replace_tables
from shoal.tables import read_table


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """``_id, doc`` of the product collection, ``doc`` as a ``VARIANT``."""
    raw = read_table(spark, root, "product_docs")
    docs, _ = parse_documents(raw.select(F.col("doc").alias("value")))
    return docs


def store_documents(spark: SparkSession, root: str, table: str, rejects_table: str) -> DataFrame:
    """Parse the collection once and store it as ``table(_id, doc VARIANT, ...)`` with search columns
    for its frequent fields, and lines that are not JSON objects in ``rejects_table``; returns the
    stored documents. Later finds read the parsed values instead of parsing text again."""
    raw = read_table(spark, root, "product_docs")
    docs, rejects = parse_documents(raw.select(F.col("doc").alias("value")))
    replace_tables(spark, {table: with_search_columns(docs, frequent_fields(docs)), rejects_table: rejects})
    return spark.table(table)


def doc_count(spark: SparkSession, root: str, packaging: str = "Glass") -> DataFrame:
    """One row: all documents, and those whose packaging equals ``packaging``."""
    docs = product_documents(spark, root)
    return docs.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(d.field_equals(F.col("doc"), "packaging", packaging)).alias("matching"))


def find_equal(docs: DataFrame, equals: dict[str, str], fields: Sequence[str],
               json_fields: Sequence[str] = ()) -> DataFrame:
    """Documents equal on every ``equals`` field; ``_id`` plus ``fields`` as text and ``json_fields``
    as JSON text."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & may_have_text(docs, name, [value]) & d.field_equals(F.col("doc"), name, value)
    return docs.where(cond).select("_id", *[d.field_text(F.col("doc"), f).alias(f) for f in fields],
                                   *[d.field_json(F.col("doc"), f).alias(f) for f in json_fields])


def doc_find_equal(spark: SparkSession, root: str) -> DataFrame:
    """Documents made in France and sold at Kornhaus: _id, code, creator, product_name, brands."""
    return find_equal(product_documents(spark, root), {"manufacturing_places": "France", "stores": "Kornhaus"},
                      ["code", "creator", "product_name"], ["brands"])


def find_at_least(docs: DataFrame, name: str, bound: float) -> DataFrame:
    """Documents whose field ``name`` is a number of at least ``bound``: _id, code, product_name."""
    doc = F.col("doc")
    return docs.where(may_reach(docs, name, bound) & d.field_at_least(doc, name, bound)).select(
        "_id", d.field_text(doc, "code").alias("code"), d.field_text(doc, "product_name").alias("product_name"))


def doc_find_range(spark: SparkSession, root: str, since: int = 1601856000) -> DataFrame:
    """Documents whose numeric ``last_modified_t`` is at least ``since``: _id, code, product_name."""
    return find_at_least(product_documents(spark, root), "last_modified_t", since)


def find_brands(docs: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Documents whose brand is one of ``brands`` (case-sensitive)."""
    return docs.where(may_have_text(docs, "brands", brands) & d.field_in(F.col("doc"), "brands", list(brands)))


def doc_find_present(spark: SparkSession, root: str, brand: str = "Alpenhof") -> DataFrame:
    """Documents of ``brand`` whose product name is present and not null, sorted by name."""
    doc = F.col("doc")
    return find_brands(product_documents(spark, root), [brand]).where(d.field_present(doc, "product_name")).select(
        "_id", d.field_text(doc, "creator").alias("creator"), d.field_text(doc, "product_name").alias("product_name"),
        d.field_json(doc, "brands").alias("brands")).orderBy(F.asc_nulls_last("product_name"), F.asc("_id"))


def doc_find_in(spark: SparkSession, root: str,
                brands: Sequence[str] = ("Brixwell", "brixwell", "Kestrel", "Ölmann"), k: int = 5) -> DataFrame:
    """The first ``k`` documents by product name (missing last, ties by _id) whose brand is one of
    ``brands`` (case-sensitive)."""
    doc = F.col("doc")
    return find_brands(product_documents(spark, root), brands).select(
        "_id", d.field_text(doc, "product_name").alias("product_name"), d.field_json(doc, "brands").alias("brands")
    ).orderBy(F.asc_nulls_last("product_name"), F.asc("_id")).limit(k)


def insert_and_remove(docs: DataFrame, new_docs: DataFrame, remove_where: Column) -> DataFrame:
    """The collection after inserting ``new_docs`` (``_id, doc``) and then removing every document
    matching ``remove_where`` (an expression over ``doc``): ``_id`` and the document as JSON text."""
    after = docs.unionByName(new_docs.select("_id", "doc"))
    return after.where(~F.coalesce(remove_where, F.lit(False))).select("_id", F.to_json("doc").alias("doc"))


def set_document_field(docs: DataFrame, doc_id: Column | str, name: str, value: Column) -> DataFrame:
    """Every document, the one with ``_id`` equal to ``doc_id`` with field ``name`` set to ``value``.

    If several documents carry that ``_id``, only the one with the smallest JSON text changes.
    """
    target = doc_id if isinstance(doc_id, Column) else F.lit(doc_id)
    text = F.to_json("doc")
    first = docs.where(F.col("_id") == target).agg(F.min(F.to_json("doc"))).scalar()
    hit = F.coalesce((F.col("_id") == target) & (text == first), F.lit(False))
    return docs.select("_id", F.when(hit, F.to_json(d.set_field(F.col("doc"), name, value))).otherwise(text)
                       .alias("doc"))


def doc_set_field(spark: SparkSession, root: str, doc_id: str | None = None, creator: str = "catalog-steward") -> DataFrame:
    """Every document, with ``creator`` set on the document ``doc_id`` (by default the smallest id)."""
    docs = product_documents(spark, root)
    target = F.lit(doc_id) if doc_id is not None else docs.agg(F.min("_id")).scalar()
    return set_document_field(docs, target, "creator", F.lit(creator))


# Reference SQL (DuckDB) over ``product_docs(doc_id, doc)``.
def _match_sql(name: str, texts: Sequence[str]) -> str:
    values = ", ".join("'" + t.replace("'", "''") + "'" for t in texts)
    return (f"((json_type(doc, '$.{name}') = 'VARCHAR' AND json_extract_string(doc, '$.{name}') IN ({values})) "
            f"OR (json_type(doc, '$.{name}') = 'ARRAY' AND len(list_filter(json_extract(doc, '$.{name}[*]'), "
            f"lambda x: json_type(x) = 'VARCHAR' AND json_extract_string(x, '$') IN ({values}))) > 0))")


DOC_COUNT_SQL = f"""SELECT count(*) AS total, count(*) FILTER (WHERE {_match_sql('packaging', ['Glass'])}) AS matching
FROM product_docs"""

DOC_FIND_EQUAL_SQL = f"""SELECT json_extract_string(doc, '$._id') AS _id, json_extract_string(doc, '$.code') AS code,
  json_extract_string(doc, '$.creator') AS creator, json_extract_string(doc, '$.product_name') AS product_name,
  CAST(json_extract(doc, '$.brands') AS VARCHAR) AS brands
FROM product_docs WHERE {_match_sql('manufacturing_places', ['France'])} AND {_match_sql('stores', ['Kornhaus'])}"""

DOC_FIND_RANGE_SQL = """SELECT json_extract_string(doc, '$._id') AS _id, json_extract_string(doc, '$.code') AS code,
  json_extract_string(doc, '$.product_name') AS product_name
FROM product_docs WHERE json_type(doc, '$.last_modified_t') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(doc, '$.last_modified_t') AS DOUBLE) >= 1601856000"""

DOC_FIND_PRESENT_SQL = f"""SELECT json_extract_string(doc, '$._id') AS _id, json_extract_string(doc, '$.creator') AS creator,
  json_extract_string(doc, '$.product_name') AS product_name, CAST(json_extract(doc, '$.brands') AS VARCHAR) AS brands
FROM product_docs WHERE {_match_sql('brands', ['Alpenhof'])}
  AND json_type(doc, '$.product_name') IS NOT NULL AND json_type(doc, '$.product_name') <> 'NULL'
ORDER BY product_name NULLS LAST, _id"""

DOC_FIND_IN_SQL = f"""SELECT json_extract_string(doc, '$._id') AS _id,
  json_extract_string(doc, '$.product_name') AS product_name, CAST(json_extract(doc, '$.brands') AS VARCHAR) AS brands
FROM product_docs WHERE {_match_sql('brands', ['Brixwell', 'brixwell', 'Kestrel', 'Ölmann'])}
ORDER BY product_name NULLS LAST, _id LIMIT 5"""
