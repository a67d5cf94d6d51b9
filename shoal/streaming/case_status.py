"""The latest case snapshot of every place, kept current while report files arrive.

The status table holds one row per place, in buckets of places. Each batch of new report rows is
reduced to the best snapshot per place and merged by the same reduction into the buckets that it
touches, as one change.
Which snapshot wins depends on the rows alone, so the order of arrival, the size of batches, late
files and batches repeated after a restart all lead to the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoal.functions.text import blank_to_null, edge_trim
from shoal.operators.resolution import is_located
from shoal.plans.case_trends import coordinates
from shoal.session import prepare, run_folder
from shoal.sources.periods import file_date
from shoal.sources.versions import Merge, merge_tables, read_tables

STATUS = "case_status"
BUCKETS = 16
COUNTS = ["confirmed", "deaths", "recovered", "active"]
COLUMNS = ["country", "state", "county", "latitude", "longitude", "report_date", *COUNTS]


def snapshots(reports: DataFrame) -> DataFrame:
    """Report rows as snapshots; rows whose file name holds no date are left out."""
    latitude, longitude = coordinates()
    located = is_located(latitude, longitude)
    names = {"country": "country_region", "state": "province_state", "county": "admin2"}
    return reports.select(
        *[blank_to_null(edge_trim(F.col(source))).alias(name) for name, source in names.items()],
        F.when(located, latitude).alias("latitude"), F.when(located, longitude).alias("longitude"),
        file_date(F.col("source_file")).alias("report_date"), *COUNTS).where(F.col("report_date").isNotNull())


def _descending(name: str) -> list[Column]:
    return [F.col(name).isNull(), -F.col(name)]


def latest_snapshots(rows: DataFrame) -> DataFrame:
    """The snapshot of each place with the latest date, then the highest counts, then the smallest
    state and county; missing values come last.

    Rows with coordinates are one place if country and coordinates are equal, rows without if
    country, state and county are.
    """
    located = F.col("latitude").isNotNull()
    order = F.struct(-F.unix_date("report_date"), *[c for name in COUNTS for c in _descending(name)],
                     F.col("state").isNull(), "state", F.col("county").isNull(), "county")
    best = rows.groupBy("country", "latitude", "longitude", F.when(~located, F.col("state")).alias("place_state"),
                        F.when(~located, F.col("county")).alias("place_county")).agg(
        F.min_by(F.struct("state", "county", "report_date", *COUNTS), order).alias("best"))
    return best.select("country", "latitude", "longitude", "best.*").select(*COLUMNS)


def update_status(batch: DataFrame, store: str) -> None:
    """Bring the status table in ``store`` up to date with a batch of report rows."""
    spark = batch.sparkSession
    place = F.pmod(F.xxhash64("country", F.col("latitude") + 0.0, F.col("longitude") + 0.0), F.lit(BUCKETS))
    merge_tables(spark, store, {STATUS: Merge(latest_snapshots(snapshots(batch)), place, latest_snapshots)})


def follow_reports(reports: DataFrame, store: str, checkpoint_dir: str,
                   update: Callable[[DataFrame, str], object] = update_status) -> StreamingQuery:
    """Update the tables in ``store`` from the stream ``reports`` until they have caught up.

    A later call with the same ``checkpoint_dir`` goes on with the files that came since.
    """
    query = (reports.writeStream.foreachBatch(lambda batch, _: update(batch, store))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def track_case_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read ``daily_reports`` as a stream and return the latest snapshot of every place.

    With the ``store`` of an earlier call, only files that came since are read.
    """
    prepare(spark)
    store = store or run_folder(spark, "case-status")
    table = f"{root.rstrip('/')}/daily_reports.parquet"
    # A stream takes a table stored as a single file only through a pattern.
    reports = spark.readStream.schema(spark.read.parquet(table).schema).parquet(f"{table}*")
    follow_reports(reports, store, f"{store}/checkpoint")
    return read_tables(spark, store)[STATUS]


CASE_STATUS_SQL = r"""
WITH named AS (
  SELECT nullif(regexp_replace(country_region, '^\s+|\s+$', '', 'g'), '') AS country,
    nullif(regexp_replace(province_state, '^\s+|\s+$', '', 'g'), '') AS state,
    nullif(regexp_replace(admin2, '^\s+|\s+$', '', 'g'), '') AS county,
    coalesce(lat, latitude) AS y, coalesce(long_, longitude) AS x,
    CAST(try_strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) AS report_date,
    confirmed, deaths, recovered, active
  FROM daily_reports),
located AS (
  SELECT *, (y IS NOT NULL AND x IS NOT NULL AND NOT (y = 0 AND x = 0)) AS known FROM named WHERE report_date IS NOT NULL)
SELECT country, state, county, CASE WHEN known THEN y END, CASE WHEN known THEN x END, report_date,
  confirmed, deaths, recovered, active
FROM located
QUALIFY row_number() OVER (
  PARTITION BY country, CASE WHEN known THEN ROW(y + 0.0, x + 0.0, NULL, NULL) ELSE ROW(NULL, NULL, state, county) END
  ORDER BY report_date DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST,
    active DESC NULLS LAST, state NULLS LAST, county NULLS LAST) = 1"""
