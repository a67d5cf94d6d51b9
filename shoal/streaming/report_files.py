"""Incremental loading of daily report files as they arrive.

A Structured Streaming file source watches a folder of ``MM-DD-YYYY.csv`` files of one header
version. Each run (``availableNow``) loads every file not yet recorded in the checkpoint, tags its
rows with the file name and season, and appends them to a Parquet table partitioned by season.
The checkpoint and the file sink's commit log make a run exactly-once: a stopped run is resumed
from the checkpoint, and files already loaded are never loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoal.session import prepare
from shoal.sources.csv_files import READ_TEXT_OPTIONS
from shoal.sources.periods import period_of


def report_stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int = 1000) -> DataFrame:
    """Rows of arriving report files under ``source_dir`` read by position under ``schema``, with
    ``source_file`` and ``period``."""
    prepare(spark)
    rows = (spark.readStream.options(**READ_TEXT_OPTIONS).option("header", "true")
            .option("maxFilesPerTrigger", str(max_files)).schema(schema).csv(source_dir))
    return rows.withColumn("source_file", F.col("_metadata.file_name")).withColumn(
        "period", period_of(F.col("source_file")))


def ingest_report_files(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                        schema: StructType, rejects_dir: str | None = None) -> StreamingQuery:
    """Load every report file not loaded before into ``target_dir`` and stop when caught up.

    Rows of files dated outside all seasons go to ``rejects_dir`` (by default ``<target_dir>-rejects``),
    through a query with its own checkpoint below ``checkpoint_dir``. Returns the finished query of
    the table (``awaitTermination`` has been called on both).
    """
    rows = report_stream(spark, source_dir, schema)
    rejects = (rows.where(F.col("period").isNull()).drop("period").writeStream.format("parquet")
               .option("path", rejects_dir or f"{target_dir}-rejects")
               .option("checkpointLocation", f"{checkpoint_dir}/rejects").trigger(availableNow=True).start())
    query = (rows.where(F.col("period").isNotNull()).writeStream.format("parquet").option("path", target_dir)
             .option("checkpointLocation", f"{checkpoint_dir}/table").partitionBy("period")
             .trigger(availableNow=True).start())
    rejects.awaitTermination()
    query.awaitTermination()
    return query
