"""Loading report CSV files: by position under a declared schema, tolerating short lines, or with
inferred types.

Text is kept byte for byte (no trimming of blanks or tabs); empty fields are NULL.

Line numbers. ``file_lines`` numbers every line of every file without reading a file in one task:
each split of a file knows its byte offset (``_metadata.file_block_start``), and rows of one
split are consecutive, so a line's number is the count of lines in earlier splits of its file
(a prefix sum over at most a few rows per file) plus its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoal.functions.text import identifier_safe
from shoal.session import cut_lineage

READ_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
}


def load_declared(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV files under ``path`` by column position under ``schema``: ``(rows, quarantine)``.

    Each header line is skipped, whatever names it holds. Lines with an unreadable value or another
    number of fields go to ``quarantine`` as ``file_path, line``.
    """
    with_line = StructType([*schema.fields, StructField("_line", StringType())])
    read = (spark.read.options(**READ_TEXT_OPTIONS).option("header", "true").option("enforceSchema", "true")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line")
            .option("recursiveFileLookup", "true").schema(with_line).csv(path))
    stored = cut_lineage(read.withColumn("_file", F.col("_metadata.file_path")))
    quarantine = stored.where("_line IS NOT NULL").select(F.col("_file").alias("file_path"), F.col("_line").alias("line"))
    return stored.where("_line IS NULL").select(*schema.fieldNames()), quarantine


def load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files under ``path`` with types inferred from the values and identifier-safe column
    names (every character other than ASCII letters, digits and '_' becomes '_')."""
    df = (spark.read.options(**READ_TEXT_OPTIONS).option("header", "true").option("inferSchema", "true")
          .option("recursiveFileLookup", "true").csv(path))
    return df.toDF(*[identifier_safe(c) for c in df.columns])


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with ``file_path``, the split's ``block_start`` and the
    line's position ``_pos`` (consecutive within a split).

    The lines are stored first: splits depend on the cores at hand, so positions of two separate
    reads may differ.
    """
    return cut_lineage(spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_pos"),
    ))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file_path, line_no`` (from 1) and ``line``."""
    raw = raw_lines(spark, path)
    blocks = raw.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, ["file_path", "block_start"])
    return numbered.select("file_path", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
                           "line")


def schema_ddl(schema: StructType) -> str:
    """``schema`` as a DDL column list, such as "`a` string, `b` bigint"."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def field_count(line) -> F.Column:
    """Number of CSV fields in a line (commas inside double-quoted text do not count)."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "q")
    return F.size(F.split(unquoted, ",", -1))


def load_jagged(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read CSV files whose lines may be shorter than ``schema``: ``(rows, quarantine)``.

    Lines with at most as many fields as the schema become rows, missing trailing fields NULL.
    Longer lines go to ``quarantine`` as ``file_path, line_no, line``. The first line of every file
    is its header and is skipped.
    """
    lines = file_lines(spark, path).where(F.col("line_no") > 1)
    width = len(schema.fields)
    n = field_count(F.col("line"))
    parsed = F.from_csv(F.col("line"), schema_ddl(schema), {**READ_TEXT_OPTIONS, "mode": "PERMISSIVE"})
    rows = lines.where(n <= width).select(parsed.alias("r")).select("r.*")
    quarantine = lines.where(n > width).select("file_path", "line_no", "line")
    return rows, quarantine
