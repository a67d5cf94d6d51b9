"""Typed product tables from the schemaless product documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import documents as d
from shoal.functions.text import edge_trim
from shoal.sources.versions import store_run
from shoal.tables import read_table

# List column -> name of an entry in its link table.
LISTS = {"brands": "brand", "categories": "category", "countries": "country"}
#: First second of the year 1 and last second of the year 9999: the times that every reader of the tables can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _entries(doc: Column, name: str) -> Column:
    """The distinct entries of a field that holds comma-joined text or an array of such texts."""
    value = d.field(doc, name)
    elements = F.try_variant_get(value, "$", "array<variant>")
    texts = F.when(d.is_text(value), F.array(F.try_variant_get(value, "$", "string"))).otherwise(
        F.transform(F.filter(elements, d.is_text), lambda e: F.try_variant_get(e, "$", "string")))
    parts = F.flatten(F.transform(texts, lambda text: F.split(text, ",")))
    kept = F.filter(F.transform(parts, edge_trim), lambda part: part != "")
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def _seconds(value: Column) -> Column:
    """Epoch seconds given as a number or as digits in text."""
    text = F.try_variant_get(value, "$", "string")
    usable = d.is_number(value) | (d.is_text(value) & text.rlike("^[0-9]+$"))
    seconds = F.when(usable, text.try_cast("decimal(38,6)"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds.cast("decimal(18,6)"))


def _number_as_written(line: Column, name: str) -> Column:
    """The spelling of a number in a top-level field, since parsing turns 1.50 into 1.5.

    All other texts are taken out of the line first; the brackets left then tell how deep a field is.
    """
    bare = F.regexp_replace(F.regexp_replace(line, r"\\.", "_"), rf'("{name}"\s*:)|"[^"]*"', "$1")
    tokens = F.regexp_extract_all(bare, F.lit(rf'[\[\]{{}}]|"{name}"\s*:\s*-?[0-9][0-9.eE+-]*'), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("field"))

    def step(at: Column, token: Column) -> Column:
        deeper = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct((at["depth"] + deeper).alias("depth"), F.when((at["depth"] == 1) & (deeper == 0), token).otherwise(at["field"]).alias("field"))

    return F.regexp_extract(F.aggregate(tokens, start, step)["field"], r":\s*(.*)", 1)


def product_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """``products``, one link table for each of ``LISTS``, and ``product_rejects`` (documents that
    are not JSON objects), from ``raw(doc_id, doc)``.

    Numbers in ``code`` and ``product_name`` are kept as written. Fields of an unexpected
    type give NULL, or an empty list. Times outside the years 1 to 9999 give NULL.
    """
    parsed = raw.select("doc_id", F.col("doc").alias("line"), F.try_parse_json("doc").alias("doc"))
    is_object = d.is_object(F.col("line"), F.col("doc"))
    doc = F.col("doc")

    def scalar(name: str) -> Column:
        value = d.field(doc, name)
        text = F.try_variant_get(value, "$", "string")
        return F.when(d.is_text(value), text).when(d.is_number(value), F.coalesce(_number_as_written(F.col("line"), name), text)).alias(name)

    def number(name: str) -> Column:
        value = d.field(doc, f"nutriments.{name}")
        return F.when(d.is_number(value), F.try_variant_get(value, "$", "double")).alias(name)

    products = parsed.where(is_object).select(
        "doc_id", scalar("code"), scalar("product_name"), *[_entries(doc, name).alias(name) for name in LISTS],
        F.timestamp_seconds(_seconds(d.field(doc, "last_modified_t"))).cast("timestamp_ntz").alias("modified_at"),
        number("energy_100g"), number("sugars_100g"))
    links = {f"product_{name}": products.select("doc_id", F.explode(name).alias(entry)) for name, entry in LISTS.items()}
    return {"products": products, **links, "product_rejects": parsed.where(~is_object).select("doc_id", "line")}


def build_product_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the tables of ``product_tables`` as one change and return the products."""
    return store_run(spark, "product-tables", product_tables(read_table(spark, root, "product_docs")), store)["products"]
