"""Numbering rows within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import cut_lineage


def number_rows(df: DataFrame, keys: list[str], position: str) -> DataFrame:
    """``df`` with column ``position``: 0, 1, 2, ... among the rows with the same ``keys``.

    Keys are not NULL. Rows are sorted by key inside each partition (no shuffle), so a group's rows
    in a partition are consecutive. Per (group, partition) the first place and the count are
    aggregated, and a prefix sum over the partitions of a group (at most one row for each) gives each
    partition's start. The places are stored once and read back, so a repeated task cannot shift them.
    """
    ordered = cut_lineage(df.sortWithinPartitions(*keys).withColumns(
        {"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}))
    blocks = ordered.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return ordered.join(offsets, [*keys, "_pid"]).select(
        *df.columns, (F.col("_offset") + F.col("_pos") - F.col("_first")).alias(position))
