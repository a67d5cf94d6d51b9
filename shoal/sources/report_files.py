"""Daily report files whose header drifts, and their seasonal staging tables.

``load_report_files`` reads every ``MM-DD-YYYY.csv`` file under a folder in a single pass:

1. all lines are read as text with their file path and split offset;
2. each file's header is the first line of its first split, stored with the file's name as one row
   per file, so that nothing about a file is worked out again for each of its lines;
3. the distinct headers - a handful of versions - decide, per version, which field position holds
   which column; every line is parsed once with a wide all-text CSV schema, and each output
   column picks its field by the line's header version;
4. text is cast to the declared column types; the header lines themselves are dropped.

``stage_periods`` then writes one folder per season in a single job, replacing a season's folder
when it is loaded again (never doubling it) and skipping seasons already marked complete, so a
restarted run only loads what is missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import identifier_safe
from shoal.session import cut_lineage
from shoal.sources.csv_files import READ_TEXT_OPTIONS, raw_lines
from shoal.sources.periods import PERIODS, period_of

# Declared types of the report columns; any other header name is read as text.
REPORT_TYPES: dict[str, str] = {
    "fips": "bigint", "admin2": "string", "province_state": "string", "country_region": "string",
    "last_update": "string", "latitude": "double", "longitude": "double", "lat": "double", "long_": "double",
    "confirmed": "bigint", "deaths": "bigint", "recovered": "bigint", "active": "bigint",
    "combined_key": "string", "incident_rate": "double", "incidence_rate": "double",
    "case_fatality_ratio": "double",
}


def _header_names(header: str) -> list[str]:
    return [identifier_safe(h.strip().strip('"').lower()) for h in header.split(",")]


def _file_headers(lines: DataFrame) -> DataFrame:
    """``file_path, source_file, header, own_columns, _header_pos``, one row per file that has lines."""
    starts = lines.where(F.col("block_start") == 0).groupBy("file_path").agg(F.min("_pos").alias("_pos"))
    firsts = lines.select("_pos", F.col("line").alias("header")).join(F.broadcast(starts), "_pos")
    return cut_lineage(firsts.select(
        "file_path", F.regexp_extract("file_path", r"([^/]+)$", 1).alias("source_file"), "header",
        F.size(F.split("header", ",")).alias("own_columns"), F.col("_pos").alias("_header_pos")))


def load_report_files(spark: SparkSession, path: str,
                      types: Mapping[str, str] = REPORT_TYPES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(rows, versions, quarantine)``: all data lines of the report files under ``path`` as typed
    columns (every column of any header version, NULL where a file lacks it) with ``source_file``; one
    row per header version with its file count; and as ``source_file, line`` the lines that hold
    values beyond their header's columns, which are not among the rows."""
    lines = raw_lines(spark, path)
    files = _file_headers(lines)
    versions = files.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    headers = [r["header"] for r in versions.select("header").collect()]
    names_per = {h: _header_names(h) for h in headers}
    width = max((len(n) for n in names_per.values()), default=1)
    wide = ", ".join(f"c{i} string" for i in range(width + 1))
    data = lines.join(F.broadcast(files), "file_path").where("_pos != _header_pos")
    fields = F.from_csv(F.col("line"), wide, {**READ_TEXT_OPTIONS, "mode": "PERMISSIVE"})
    # Through inline() the fields are columns of their own; fields of a struct would each parse the line again.
    fields_of = data.select("source_file", "header", "own_columns", "line", F.inline(F.array(fields)))
    beyond = F.coalesce(*[F.when(F.col("own_columns") <= i, F.col(f"c{i}")) for i in range(width + 1)])
    quarantine = fields_of.where(beyond.isNotNull()).select("source_file", "line")
    parsed = fields_of.where(beyond.isNull())
    columns = sorted({c for n in names_per.values() for c in n})
    out = {}
    for col in columns:
        expr = None
        for h, names in names_per.items():
            if col in names:
                pick = F.col(f"c{names.index(col)}")
                expr = F.when(F.col("header") == h, pick) if expr is None else expr.when(F.col("header") == h, pick)
        out[col] = expr.cast(types.get(col, "string"))
    return parsed.select("source_file", *[e.alias(c) for c, e in out.items()]), versions, quarantine


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _mark_complete(spark: SparkSession, folder: str) -> None:
    p, fs = _fs(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(p, True).close()


COMPLETE_MARKER = "_PERIOD_COMPLETE"


def stage_periods(spark: SparkSession, rows: DataFrame, out_root: str, columns: Sequence[str],
                  periods: Sequence[str] = tuple(PERIODS)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the rows of every pending period to ``<out_root>/period=<name>`` in one job; returns
    ``(staged, counts, outside)``.

    A period is pending until its folder carries a completion marker. Pending periods are written
    with dynamic partition overwrite, so a period loaded again is replaced, never doubled, and
    completed periods are left untouched; markers are added only after the write has committed, so
    a run stopped midway redoes exactly the unfinished periods. ``outside`` lists files dated
    outside every period, which are not loaded.
    """
    tagged = rows.withColumn("period", period_of(F.col("source_file")))
    pending = [p for p in periods if not _exists(spark, f"{out_root}/period={p}/{COMPLETE_MARKER}")]
    if pending:
        (tagged.where(F.col("period").isin(*pending)).select(*columns, "period").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(out_root))
        for p in pending:
            _mark_complete(spark, f"{out_root}/period={p}")
    staged = spark.read.parquet(out_root).select("period", *columns)
    counts = staged.groupBy("period").agg(F.count(F.lit(1)).alias("row_count"))
    outside = (tagged.where(F.col("period").isNull()).groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("row_count")))
    return staged, counts, outside
