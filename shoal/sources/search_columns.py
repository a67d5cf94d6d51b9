"""Search columns: frequent fields of schemaless documents as typed columns beside the document.

A filter on a field inside a ``VARIANT`` reads every document. A table with search columns also has,
for each field that many documents have, its text, its number, and whether it holds anything else
(an array, say). Tests on these columns reach the Parquet scan, which skips the row groups where no
document can match; the exact test then runs on the documents that are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.documents import field, is_number, is_text

LEAST_SHARE = 0.2


def frequent_fields(docs: DataFrame, least_share: float = LEAST_SHARE) -> list[str]:
    """Top-level fields that at least ``least_share`` of the documents have, in alphabetical order.

    Only names of letters, digits and underscores count. There are few: not more than the fields of
    an average document divided by ``least_share``.
    """
    names = docs.select(F.explode(F.map_keys(F.try_variant_get("doc", "$", "map<string,variant>"))).alias("name"))
    counts = names.where(F.col("name").rlike("^[A-Za-z0-9_]+$")).groupBy("name").count()
    total = docs.agg(F.count(F.lit(1))).scalar()
    return sorted(row["name"] for row in counts.where(F.col("count") >= F.lit(least_share) * total).select("name").collect())


def with_search_columns(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``docs`` with ``<field>_text``, ``<field>_number`` and ``<field>_other`` for each field.

    All three are NULL where a document lacks the field. ``_other`` is TRUE for values that are
    neither text nor number, JSON null included. Existing columns are kept.
    """
    columns = {}
    for name in fields:
        value = field(F.col("doc"), name)
        columns[f"{name}_text"] = F.when(is_text(value), F.try_variant_get(value, "$", "string"))
        columns[f"{name}_number"] = F.when(is_number(value), F.try_variant_get(value, "$", "double"))
        columns[f"{name}_other"] = F.when(value.isNotNull() & ~is_text(value) & ~is_number(value), F.lit(True))
    return docs.withColumns({name: column for name, column in columns.items() if name not in docs.columns})


def may_have_text(docs: DataFrame, name: str, texts: Sequence[str]) -> Column:
    """FALSE or NULL only for documents whose field surely is none of ``texts`` and no array holding one."""
    if f"{name}_other" not in docs.columns:
        return F.lit(True)
    return F.col(f"{name}_text").isin(*texts) | (F.col(f"{name}_other") == F.lit(True))


def may_reach(docs: DataFrame, name: str, bound: float) -> Column:
    """FALSE or NULL only for documents whose field surely is no number of at least ``bound``."""
    return F.col(f"{name}_number") >= F.lit(float(bound)) if f"{name}_number" in docs.columns else F.lit(True)
