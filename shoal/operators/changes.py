"""Table changes as functions from DataFrames to DataFrames.

Each change returns the new table together with a one-row DataFrame of affected-row counts, so a
caller can check a change before storing it (``shoal.sources.sinks.replace_table``). Nothing
here writes; multi-table changes compute and validate every output first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def coerce_text_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns of ``rows`` to the types of ``schema``; omitted columns become NULL.

    A non-NULL value that cannot be cast raises an error when the result is computed, so a bad
    row fails the whole insert instead of being stored as NULL.
    """
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            bad = src.isNotNull() & cast.isNull()
            msg = F.concat(F.lit(f"cannot store value in {field.name}: "), src.cast("string"))
            cols.append(F.when(bad, F.raise_error(msg).cast(field.dataType)).otherwise(cast).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def insert_rows(table: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append text ``rows`` to ``table`` after coercion; returns ``(table, counts)`` with ``inserted``."""
    typed = coerce_text_rows(rows, table.schema)
    return table.unionByName(typed), typed.agg(F.count(F.lit(1)).alias("inserted"))


def update_where(table: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Set columns on rows where ``condition`` is TRUE; every expression reads the old row.

    Returns ``(table, counts)`` with ``updated``.
    """
    hit = F.coalesce(condition, F.lit(False))
    new_cols = {name: F.when(hit, expr).otherwise(F.col(name)).cast(table.schema[name].dataType)
                for name, expr in assignments.items()}
    return table.withColumns(new_cols), table.agg(F.count_if(hit).alias("updated"))


def delete_where(table: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows where ``condition`` is TRUE (a NULL test keeps the row).

    Returns ``(table, counts)`` with ``deleted``.
    """
    hit = F.coalesce(condition, F.lit(False))
    return table.where(~hit), table.agg(F.count_if(hit).alias("deleted"))


def upsert_by_key(table: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace every row of ``table`` with the same key; other rows stay."""
    keep = table.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return keep.unionByName(updates.select(*table.columns))


def append_and_update_mean(parents: DataFrame, children: DataFrame, new_children: DataFrame, parent_key: str,
                           child_key: str, value: str, mean: str, count: str) -> tuple[DataFrame, DataFrame]:
    """Append ``new_children`` and fold them into each parent's running mean.

    For a parent with ``k`` new values summing to ``s``: ``mean = (mean * count + s) / (count + k)``
    and ``count = count + k``. A NULL mean or count stays NULL. Returns ``(parents, children)``.
    """
    added = new_children.groupBy(child_key).agg(F.count(F.lit(1)).alias("_k"), F.sum(value).alias("_s"))
    joined = parents.join(added, parents[parent_key] == added[child_key], "left")
    has_new = F.col("_k").isNotNull()
    m, n = F.col(mean), F.col(count)
    new_mean = F.when(has_new, (m * n + F.col("_s")) / (n + F.col("_k"))).otherwise(m)
    new_count = F.when(has_new, n + F.col("_k")).otherwise(n)
    updated = joined.withColumns({mean: new_mean.cast(parents.schema[mean].dataType),
                                  count: new_count.cast(parents.schema[count].dataType)})
    appended = children.unionByName(new_children, allowMissingColumns=True)
    return updated.select(*parents.columns), appended
