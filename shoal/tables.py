"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
