"""Data-quality checks. Each returns a small DataFrame of counts; none collects table data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``distinct_keys`` (distinct key tuples, tuples holding NULL included) and ``row_count``.

    The key is unique exactly when the two numbers are equal.
    """
    tuple_col = F.struct(*[F.col(k) for k in keys])
    return df.agg(F.count_distinct(tuple_col).alias("distinct_keys"), F.count(F.lit(1)).alias("row_count"))


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                 null_is_orphan: bool = True) -> DataFrame:
    """One row ``violations``: child rows whose key matches no parent row.

    With ``null_is_orphan`` a NULL child key counts as an orphan (a left join with a NULL test);
    otherwise NULL keys pass, as a declared foreign key would let them.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    probe = child.select(F.col(child_key).alias("_ck"))
    if not null_is_orphan:
        probe = probe.where(F.col("_ck").isNotNull())
    missing = probe.join(keys, probe["_ck"] == keys["_pk"], "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations"))


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row ``null_count``: rows where ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_count"))


def row_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``rows_before, rows_after`` for a step that must not lose rows."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.select("rows_before", a.select("rows_after").scalar().alias("rows_after"))


def constraint_report(checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One row per named foreign key: ``constraint_name, child_rows, violations``.

    Each check is ``(name, child, child_column, parent, parent_column)``. NULL child keys pass;
    repeated child rows count each time. A constraint holds exactly when ``violations`` is 0.
    """
    parts = []
    for name, child, ccol, parent, pcol in checks:
        keys = parent.select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        flagged = child.select(F.col(ccol).alias("_ck")).join(keys, F.col("_ck") == F.col("_pk"), "left")
        parts.append(flagged.agg(
            F.lit(name).alias("constraint_name"),
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("_ck").isNotNull() & F.col("_pk").isNull()).alias("violations"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_groups(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most repeated key tuples (NULL is a value), with their ``key_rows`` count.

    Ranked by count descending, then the keys ascending with NULLs last.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") > 1)
    return counts.orderBy(F.desc("key_rows"), *[F.asc_nulls_last(c) for c in keys]).limit(k)
