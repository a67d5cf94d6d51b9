"""The case mart: daily report rows become a location dimension and a case fact table.

Steps:

1. *Staging* - reconcile drifting columns, derive each row's location key text (see
   ``shoal.functions.keys.location_key``) and its stable 64-bit ``id``.
2. *Locations* - distinct location rows; 'city, state' text split into city and state; per
   ``(id, country)`` keep the rows ranked first by latitude, longitude, combined_key descending
   (ties kept).
3. *Cases* - parse ``last_update`` into UTC wall-clock time (rows with no time are returned as
   rejects), drop exact copies, and per ``(location_id, last_update)`` keep the rows ranked first
   by confirmed, deaths, recovered descending (ties kept).

Exact copies are removed before ranking: the distinct is a partial aggregate, so files loaded
twice collapse on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.keys import location_key, stable_id
from shoal.functions.text import split_city_state
from shoal.functions.timeparse import parse_report_time, time_shape
from shoal.operators.quality import duplicate_groups
from shoal.operators.resolution import LOCATION_COLUMNS
from shoal.plans.seasonal import REPORT_TIME_SQL, report_rows
from shoal.session import cut_lineage
from shoal.tables import read_table

FACT_COLUMNS = ["location_id", "last_update", "confirmed", "deaths", "recovered", "active", "incident_rate",
                "case_fatality_ratio"]
MEASURES = ["confirmed", "deaths", "recovered", "active", "incident_rate", "case_fatality_ratio"]


def staged_reports(reports: DataFrame) -> DataFrame:
    """One row per report row with reconciled columns, ``location_key`` and ``id``."""
    rows = report_rows(reports)
    key = location_key(F.col("fips"), F.col("admin2"), F.col("province_state"), F.col("country_region"))
    return rows.select(
        "source_file",
        key.alias("location_key"),
        stable_id(key).alias("id"),
        "fips", "admin2", "province_state",
        F.col("country_region").alias("country"),
        "last_update",
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        "confirmed", "deaths", "recovered", "active", "combined_key",
        F.col("rate").alias("incident_rate"),
        "case_fatality_ratio",
    )


def build_locations(staged: DataFrame) -> DataFrame:
    """The location dimension (see the module docstring, step 2)."""
    raw = staged.select("id", "fips", "admin2", "province_state", "country", "latitude", "longitude",
                        "combined_key").distinct()
    city, state = split_city_state(F.col("province_state"))
    rows = raw.select("id", "fips", "admin2", city.alias("city"), state.alias("state"), "country", "latitude",
                      "longitude", "combined_key")
    return keep_top_locations(rows)


def keep_top_locations(rows: DataFrame) -> DataFrame:
    """Per ``(id, country)`` keep the rows ranked first by latitude, longitude and combined key
    descending (NULLs last), ties included."""
    order = Window.partitionBy("id", "country").orderBy(
        F.desc_nulls_last("latitude"), F.desc_nulls_last("longitude"), F.desc_nulls_last("combined_key"))
    return rows.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1).select(*LOCATION_COLUMNS)


def keep_top_facts(facts: DataFrame) -> DataFrame:
    """Per ``(location_id, last_update)`` keep the facts ranked first by confirmed, deaths and
    recovered descending (NULLs last), ties included."""
    order = Window.partitionBy("location_id", "last_update").orderBy(
        F.desc_nulls_last("confirmed"), F.desc_nulls_last("deaths"), F.desc_nulls_last("recovered"))
    return facts.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1).select(*FACT_COLUMNS)


def parse_facts(staged: DataFrame) -> DataFrame:
    """Fact rows with parsed ``last_update`` and the original text in ``last_update_text``."""
    return staged.select(
        F.col("id").alias("location_id"),
        parse_report_time(F.col("last_update")).alias("last_update"),
        *MEASURES,
        F.col("last_update").alias("last_update_text"),
        "source_file",
    )


def build_cases(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(cases, rejects)``: the fact table, and the rows whose time text has no accepted shape."""
    parsed = parse_facts(staged)
    rejects = parsed.where(F.col("last_update").isNull()).select("source_file", "location_id", "last_update_text")
    accepted = parsed.where(F.col("last_update").isNotNull()).select(*FACT_COLUMNS).distinct()
    return keep_top_facts(accepted), rejects


def case_mart(spark: SparkSession, root: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(locations, cases)`` built from ``daily_reports`` under ``root``.

    With ``materialize`` both are stored in the shared checkpoint folder first (see
    ``shoal.session.cut_lineage``), for callers that read them several times.
    """
    staged = staged_reports(read_table(spark, root, "daily_reports"))
    cases, _ = build_cases(staged)
    locations = build_locations(staged)
    if materialize:
        return cut_lineage(locations), cut_lineage(cases)
    return locations, cases


def build_case_mart(spark: SparkSession, root: str) -> DataFrame:
    """The case fact table of the mart: one row per kept (location, time) fact."""
    return case_mart(spark, root)[1]


def build_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension of the mart."""
    return case_mart(spark, root)[0]


def duplicate_key_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most repeated (location key, time text) keys of the staged facts, with their rows.

    Only keys with more than one row rank; every report row of a top key is returned, copies
    included. The top keys are at most ``k`` rows, so joining them back is a broadcast.
    """
    staged = staged_reports(read_table(spark, root, "daily_reports"))
    keys = ["location_key", "last_update"]
    top = duplicate_groups(staged, keys, k).select(
        F.col("location_key").alias("_key"), F.col("last_update").alias("_time"), "key_rows")
    cond = F.col("location_key").eqNullSafe(F.col("_key")) & F.col("last_update").eqNullSafe(F.col("_time"))
    joined = staged.join(F.broadcast(top), cond, "inner")
    return joined.select(F.col("_key").alias("location_key"), F.col("_time").alias("last_update"), "key_rows",
                         "source_file", "confirmed", "deaths", "recovered")


def profile_formats(spark: SparkSession, root: str) -> DataFrame:
    """Which text shapes ``last_update`` holds: shape, row count and one example of each."""
    reports = read_table(spark, root, "daily_reports")
    return (reports.groupBy(time_shape(F.col("last_update")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("last_update").alias("example")))


def value_counts(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """How often each raw ``province_state`` text occurs among rows of ``country`` (NULL included)."""
    reports = read_table(spark, root, "daily_reports")
    return (reports.where(F.col("country_region") == country)
            .groupBy("province_state").agg(F.count(F.lit(1)).alias("row_count")))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A few report rows in no set order."""
    reports = read_table(spark, root, "daily_reports")
    return reports.select("source_file", "country_region", "province_state", "last_update", "confirmed").limit(n)


# Reference SQL (DuckDB).
STAGED_SQL = """SELECT *,
  CASE WHEN country_region IS NULL THEN NULL
       WHEN province_state IS NULL THEN country_region
       WHEN country_region <> 'US' THEN province_state || country_region
       ELSE concat_ws('', CAST(fips AS VARCHAR), admin2, province_state, country_region) END AS location_key
FROM daily_reports"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH s AS ({STAGED_SQL}),
top AS (
  SELECT location_key, last_update, count(*) AS key_rows FROM s GROUP BY ALL HAVING count(*) > 1
  ORDER BY key_rows DESC, location_key NULLS LAST, last_update NULLS LAST LIMIT 10)
SELECT t.location_key, t.last_update, t.key_rows, s.source_file, s.confirmed, s.deaths, s.recovered
FROM s JOIN top t ON s.location_key IS NOT DISTINCT FROM t.location_key
  AND s.last_update IS NOT DISTINCT FROM t.last_update"""

VALUE_COUNTS_SQL = """SELECT province_state, count(*) AS row_count FROM daily_reports
WHERE country_region = 'US' GROUP BY province_state"""

PROFILE_FORMATS_SQL = r"""SELECT CASE
  WHEN last_update IS NULL THEN NULL
  WHEN strpos(last_update, '-') > 0 AND strpos(last_update, ' ') > 0 AND strpos(last_update, '+') > 0 THEN 'dash_offset'
  WHEN strpos(last_update, '-') > 0 AND strpos(last_update, ' ') > 0 THEN 'dash'
  WHEN strpos(last_update, '/') > 0 AND length(split_part(split_part(last_update, ' ', 1), '/', 3)) = 2 THEN 'slash_2'
  WHEN strpos(last_update, '/') > 0 AND length(split_part(split_part(last_update, ' ', 1), '/', 3)) = 4 THEN 'slash_4'
  WHEN strpos(last_update, '-') > 0 AND strpos(last_update, 'T') > 0 THEN 'iso_t'
  ELSE 'other' END AS shape, count(*) AS row_count, min(last_update) AS example
FROM daily_reports GROUP BY shape"""

# Reference SQL (DuckDB) for the mart tables; ids use the same MD5 prefix as ``stable_id``.
MART_CTES_SQL = f"""s AS ({STAGED_SQL}),
st AS (
  SELECT ('0x' || substr(md5(location_key), 1, 15))::BIGINT AS id, fips, admin2, province_state,
    country_region AS country, last_update, coalesce(lat, latitude) AS latitude,
    coalesce(long_, longitude) AS longitude, confirmed, deaths, recovered, active, combined_key,
    coalesce(incident_rate, incidence_rate) AS incident_rate, case_fatality_ratio
  FROM s),
facts AS (
  SELECT DISTINCT id AS location_id, ({REPORT_TIME_SQL}) AS last_update, confirmed, deaths, recovered, active,
    incident_rate, case_fatality_ratio
  FROM st WHERE ({REPORT_TIME_SQL}) IS NOT NULL),
cases AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, rank() OVER (PARTITION BY location_id, last_update
      ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) AS r
    FROM facts) WHERE r = 1),
raw_locations AS (
  SELECT DISTINCT id, fips, admin2, province_state, country, latitude, longitude, combined_key FROM st),
split_locations AS (
  SELECT id, fips, admin2,
    CASE WHEN strpos(province_state, ',') > 0 THEN split_part(province_state, ',', 1) END AS city,
    CASE WHEN strpos(province_state, ',') > 0 THEN split_part(province_state, ',', 2) ELSE province_state END AS state,
    country, latitude, longitude, combined_key
  FROM raw_locations),
locations AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, rank() OVER (PARTITION BY id, country
      ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST, combined_key DESC NULLS LAST) AS r
    FROM split_locations) WHERE r = 1)"""

BUILD_CASE_MART_SQL = f"""WITH {MART_CTES_SQL}
SELECT location_id, last_update, confirmed, deaths, recovered, active, incident_rate, case_fatality_ratio FROM cases"""

BUILD_LOCATION_DIMENSION_SQL = f"""WITH {MART_CTES_SQL}
SELECT id, fips, admin2, city, state, country, latitude, longitude, combined_key FROM locations"""


def case_time_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose time text has no accepted shape, so the case table leaves them out:
    source_file, location_id, last_update (the text) and its shape."""
    staged = staged_reports(read_table(spark, root, "daily_reports"))
    _, rejects = build_cases(staged)
    return rejects.select("source_file", "location_id", F.col("last_update_text").alias("last_update"),
                          time_shape(F.col("last_update_text")).alias("shape"))


CASE_TIME_REJECTS_SQL = f"""WITH {MART_CTES_SQL}
SELECT s.source_file, ('0x' || substr(md5(s.location_key), 1, 15))::BIGINT AS location_id, s.last_update,
  CASE WHEN s.last_update IS NULL THEN NULL
    WHEN strpos(s.last_update, '-') > 0 AND strpos(s.last_update, ' ') > 0 AND strpos(s.last_update, '+') > 0
      THEN 'dash_offset'
    WHEN strpos(s.last_update, '-') > 0 AND strpos(s.last_update, ' ') > 0 THEN 'dash'
    WHEN strpos(s.last_update, '/') > 0 AND length(split_part(split_part(s.last_update, ' ', 1), '/', 3)) = 2
      THEN 'slash_2'
    WHEN strpos(s.last_update, '/') > 0 AND length(split_part(split_part(s.last_update, ' ', 1), '/', 3)) = 4
      THEN 'slash_4'
    WHEN strpos(s.last_update, '-') > 0 AND strpos(s.last_update, 'T') > 0 THEN 'iso_t'
    ELSE 'other' END AS shape
FROM s WHERE ({REPORT_TIME_SQL.replace('last_update', 's.last_update')}) IS NULL"""
