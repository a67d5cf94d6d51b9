"""Fixed-length property-graph patterns as joins.

A graph is two DataFrames: ``nodes(node_id, labels array<string>, props variant)`` and
``edges(edge_id, src, dst, rel_type)``. A pattern of fixed length is a chain of equi-joins
between node and edge sets; existence tests are semi joins, so they never multiply rows.
Results are bags: every matching path is one row. One edge is never used twice in a path,
because consecutive hops follow different edge sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def graph_nodes(raw_nodes: DataFrame) -> DataFrame:
    """``node_id, labels, props`` with labels sorted and de-duplicated and props as a variant."""
    return raw_nodes.select("node_id", F.sort_array(F.array_distinct("labels")).alias("labels"),
                            F.try_parse_json("props").alias("props"))


def with_label(nodes: DataFrame, label: str) -> DataFrame:
    """Nodes carrying ``label``."""
    return nodes.where(F.array_contains("labels", label))


def prop_text(name: str, props: str = "props") -> Column:
    """A property as text (ids in props are compared as text)."""
    return F.try_variant_get(F.col(props), f"$.{name}", "string")


def prop_number(name: str, props: str = "props") -> Column:
    """A property as a number, NULL when it is missing or not a number."""
    v = F.variant_get(F.col(props), f"$.{name}", "variant")
    numeric = F.coalesce(F.schema_of_variant(v).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"),
                         F.lit(False))
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def hop(left: DataFrame, left_key: str, edges: DataFrame, right: DataFrame, right_key: str,
        rel_type: str | None = None) -> DataFrame:
    """Join ``left`` to ``right`` through one directed edge (of ``rel_type``, or any type)."""
    e = edges if rel_type is None else edges.where(F.col("rel_type") == rel_type)
    e = e.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"), F.col("edge_id").alias("_edge"))
    through = left.join(e, F.col(left_key) == F.col("_src"))
    return through.join(right, F.col("_dst") == F.col(right_key)).drop("_src", "_dst", "_edge")


def has_neighbours(sources: DataFrame, key: str, edges: DataFrame, targets: Sequence[DataFrame],
                   rel_type: str | None = None) -> DataFrame:
    """Keep ``sources`` rows whose node links to at least one node of **every** target set."""
    e = edges if rel_type is None else edges.where(F.col("rel_type") == rel_type)
    out = sources
    for t in targets:
        linked = (e.join(t.select(F.col("node_id").alias("dst")), "dst", "left_semi")
                  .select(F.col("src").alias(key)).distinct())
        out = out.join(linked, key, "left_semi")
    return out


def detach_delete(nodes: DataFrame, edges: DataFrame, match: Column) -> tuple[DataFrame, DataFrame]:
    """Remove nodes matching ``match`` and every edge touching them: ``(nodes, edges)`` remaining."""
    hit = F.coalesce(match, F.lit(False))
    kept = nodes.where(~hit)
    ids = kept.select("node_id")
    kept_edges = (edges.join(ids.select(F.col("node_id").alias("src")), "src", "left_semi")
                  .join(ids.select(F.col("node_id").alias("dst")), "dst", "left_semi"))
    return kept, kept_edges.select("edge_id", "src", "dst", "rel_type")
