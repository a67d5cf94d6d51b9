"""Loading document collections from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.documents import is_object


def parse_documents(lines: DataFrame, text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split JSON text lines into ``(documents, rejects)``.

    ``documents`` has ``_id`` (the document's ``_id`` as text) and ``doc`` (the whole object as a
    ``VARIANT``, keeping number, text, array, object and null types, and telling a missing field from
    a null one). Lines that do not parse, or are not JSON objects, go to ``rejects`` unchanged.
    """
    parsed = lines.select(F.col(text_col).alias("line"), F.try_parse_json(F.col(text_col)).alias("doc"))
    object_line = is_object(F.col("line"), F.col("doc"))
    docs = parsed.where(object_line).select(F.try_variant_get("doc", "$._id", "string").alias("_id"), "doc")
    rejects = parsed.where(~object_line).select("line")
    return docs, rejects


def load_json_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files under ``path`` into ``(documents, rejects)`` (see ``parse_documents``)."""
    return parse_documents(spark.read.text(path))
