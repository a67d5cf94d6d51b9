"""Seasonal case-report rankings.

Each job reads the stacked daily reports, keeps the rows of one or two seasons (see
``shoal.sources.periods``), filters on a measure, aggregates per country (or per country and
coordinate) and keeps the top or bottom k. Drifting column names are reconciled first:

* ``rate`` is ``incident_rate``, or ``incidence_rate`` where that is NULL;
* ``lat`` is ``lat``, else ``latitude``; ``long`` is ``long_``, else ``longitude``.

Countries are compared as raw text. Means skip NULLs; NULL means rank last; ties are broken by
the group keys ascending, so every result is deterministic.

Plan shape: one pruned Parquet scan (season tests and measure filters pushed down), a partial
hash aggregate before the only shuffle, and a ``TakeOrderedAndProject`` for the top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.timeparse import parse_report_time
from shoal.sources.periods import in_periods, period_of
from shoal.tables import read_table


def report_rows(reports: DataFrame) -> DataFrame:
    """Add the reconciled ``rate``, ``lat`` and ``long`` columns and the ``period`` of each row."""
    return reports.withColumns({
        "period": period_of(F.col("source_file")),
        "rate": F.coalesce(F.col("incident_rate"), F.col("incidence_rate")),
        "lat": F.coalesce(F.col("lat"), F.col("latitude")),
        "long": F.coalesce(F.col("long_"), F.col("longitude")),
    })


def season_rows(reports: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Rows of the given periods, with reconciled columns."""
    periods = list(periods)
    return report_rows(reports.where(in_periods(F.col("source_file"), periods)))


def ranked_groups(rows: DataFrame, keys: Sequence[str], aggs: dict[str, Column], order: Sequence[Column],
                  k: int) -> DataFrame:
    """Aggregate ``rows`` per ``keys`` and keep the first ``k`` groups in ``order``."""
    grouped = rows.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return grouped.orderBy(*order).limit(k).select(*keys, *aggs.keys())


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_reports")


def _point_order(first: Column) -> list[Column]:
    return [first, F.asc_nulls_last("country_region"), F.asc_nulls_last("lat"), F.asc_nulls_last("long")]


def top_mean_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 countries by mean case fatality ratio over summer 2020 rows with rate >= 25."""
    rows = season_rows(_reports(spark, root), ["summer2020"]).where(F.col("rate") >= 25)
    return ranked_groups(rows, ["country_region"],
                         {"average_case_fatality_ratio": F.avg("case_fatality_ratio")},
                         [F.desc_nulls_last("average_case_fatality_ratio"), F.asc("country_region")], 15)


def top_mean_by_point(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 (country, lat, long) by mean recovered over fall 2020 rows with rate >= 2000."""
    rows = season_rows(_reports(spark, root), ["fall2020"]).where(F.col("rate") >= 2000)
    return ranked_groups(rows, ["country_region", "lat", "long"], {"average_recovered": F.avg("recovered")},
                         _point_order(F.desc_nulls_last("average_recovered")), 10)


def top_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per country, peak deaths and recovered over winter and spring 2020 rows with deaths > 1500;
    the top 10 by recovered, then deaths."""
    rows = season_rows(_reports(spark, root), ["winter2020", "spring2020"]).where(F.col("deaths") > 1500)
    return ranked_groups(rows, ["country_region"],
                         {"highest_num_deaths": F.max("deaths"), "highest_num_recovered": F.max("recovered")},
                         [F.desc_nulls_last("highest_num_recovered"), F.desc_nulls_last("highest_num_deaths"),
                          F.asc("country_region")], 10)


def compare_peaks(spark: SparkSession, root: str, countries: Sequence[str] = ("US", "India")) -> DataFrame:
    """Peak active cases of the named countries (exact text) over summer and fall 2020, descending."""
    rows = season_rows(_reports(spark, root), ["summer2020", "fall2020"]).where(
        F.col("country_region").isin(*countries))
    return ranked_groups(rows, ["country_region"], {"highest_num_active": F.max("active")},
                         [F.desc_nulls_last("highest_num_active"), F.asc("country_region")], len(countries))


def low_ratio_since(spark: SparkSession, root: str, since: str = "2020-06-24 00:00:00") -> DataFrame:
    """Lowest 10 countries by mean positive fatality ratio over all fall 2020 rows and the summer
    2020 rows whose report time is at or after ``since``."""
    rows = season_rows(_reports(spark, root), ["summer2020", "fall2020"])
    recent = (F.col("period") == "fall2020") | (
        parse_report_time(F.col("last_update")) >= F.lit(since).cast("timestamp_ntz"))
    rows = rows.where(F.coalesce(recent, F.lit(False)) & (F.col("case_fatality_ratio") > 0))
    return ranked_groups(rows, ["country_region"], {"avg_case_fatality_ratio": F.avg("case_fatality_ratio")},
                         [F.asc_nulls_last("avg_case_fatality_ratio"), F.asc("country_region")], 10)


def low_mean_rate(spark: SparkSession, root: str) -> DataFrame:
    """Lowest 10 countries by mean positive incident rate over winter and spring 2020."""
    rows = season_rows(_reports(spark, root), ["winter2020", "spring2020"]).where(F.col("rate") > 0)
    return ranked_groups(rows, ["country_region"], {"avg_incident_rate": F.avg("rate")},
                         [F.asc_nulls_last("avg_incident_rate"), F.asc("country_region")], 10)


def low_mean_no_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Lowest 10 countries by mean confirmed over winter and spring 2021 rows with confirmed cases
    and no deaths."""
    rows = season_rows(_reports(spark, root), ["winter2021", "spring2021"]).where(
        (F.col("confirmed") > 0) & (F.col("deaths") == 0))
    return ranked_groups(rows, ["country_region"], {"avg_confirmed": F.avg("confirmed")},
                         [F.asc_nulls_last("avg_confirmed"), F.asc("country_region")], 10)


def low_mean_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Lowest 5 countries by mean positive fatality ratio over winter and spring 2021."""
    rows = season_rows(_reports(spark, root), ["winter2021", "spring2021"]).where(
        F.col("case_fatality_ratio") > 0)
    return ranked_groups(rows, ["country_region"], {"avg_case_fatality_ratio": F.avg("case_fatality_ratio")},
                         [F.asc_nulls_last("avg_case_fatality_ratio"), F.asc("country_region")], 5)


def top_mean_since(spark: SparkSession, root: str, since: str = "2021-01-21 00:00:00") -> DataFrame:
    """Top 15 (country, lat, long) by mean deaths over winter 2021 rows at or after ``since`` and
    all spring 2021 rows."""
    rows = season_rows(_reports(spark, root), ["winter2021", "spring2021"])
    recent = (F.col("period") == "spring2021") | (
        parse_report_time(F.col("last_update")) >= F.lit(since).cast("timestamp_ntz"))
    rows = rows.where(F.coalesce(recent, F.lit(False)))
    return ranked_groups(rows, ["country_region", "lat", "long"], {"average_deaths": F.avg("deaths")},
                         _point_order(F.desc_nulls_last("average_deaths")), 15)


def top_two_means(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 countries by mean fatality ratio, with mean active, over spring 2021 rows with
    ratio >= 3.5 and active cases."""
    rows = season_rows(_reports(spark, root), ["spring2021"]).where(
        (F.col("case_fatality_ratio") >= 3.5) & (F.col("active") > 0))
    return ranked_groups(rows, ["country_region"],
                         {"avg_case_fatality": F.avg("case_fatality_ratio"), "avg_active_cases": F.avg("active")},
                         [F.desc_nulls_last("avg_case_fatality"), F.asc("country_region")], 10)


# Reference SQL (DuckDB) for the same rankings, over the raw ``daily_reports`` table.
SEASON_SQL = """CASE
  WHEN substr(source_file, 7, 4) = '2020' AND substr(source_file, 1, 2) IN ('01', '02') THEN 'winter2020'
  WHEN substr(source_file, 7, 4) = '2020' AND substr(source_file, 1, 2) IN ('03', '04', '05') THEN 'spring2020'
  WHEN substr(source_file, 7, 4) = '2020' AND substr(source_file, 1, 2) IN ('06', '07', '08') THEN 'summer2020'
  WHEN substr(source_file, 7, 4) = '2020' AND substr(source_file, 1, 2) IN ('09', '10', '11') THEN 'fall2020'
  WHEN (substr(source_file, 7, 4) = '2020' AND substr(source_file, 1, 2) = '12')
    OR (substr(source_file, 7, 4) = '2021' AND substr(source_file, 1, 2) IN ('01', '02')) THEN 'winter2021'
  WHEN substr(source_file, 7, 4) = '2021' AND substr(source_file, 1, 2) IN ('03', '04') THEN 'spring2021'
END"""

REPORT_TIME_SQL = r"""CASE
  WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+\d{2}(:?\d{2})?')
    THEN try_strptime(substr(last_update, 1, 19), '%Y-%m-%d %H:%M:%S')
         - to_hours(CAST(substr(last_update, 21, 2) AS INTEGER))
         - to_minutes(coalesce(TRY_CAST(nullif(regexp_extract(last_update, '\+\d{2}:?(\d{2})$', 1), '') AS INTEGER), 0))
  WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
    THEN try_strptime(last_update, '%m/%d/%y %H:%M')
  WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
    THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
END"""

REPORT_ROWS_SQL = f"""SELECT *, {SEASON_SQL} AS period,
  coalesce(incident_rate, incidence_rate) AS rate,
  coalesce(lat, latitude) AS lat_, coalesce(long_, longitude) AS long__,
  {REPORT_TIME_SQL} AS report_time
FROM daily_reports"""

TOP_MEAN_RATIO_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(case_fatality_ratio) AS average_case_fatality_ratio
FROM r WHERE period = 'summer2020' AND rate >= 25
GROUP BY country_region ORDER BY average_case_fatality_ratio DESC NULLS LAST, country_region LIMIT 15"""

TOP_MEAN_BY_POINT_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, lat_ AS lat, long__ AS long, avg(recovered) AS average_recovered
FROM r WHERE period = 'fall2020' AND rate >= 2000
GROUP BY country_region, lat_, long__
ORDER BY average_recovered DESC NULLS LAST, country_region, lat NULLS LAST, long NULLS LAST LIMIT 10"""

TOP_PEAKS_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, max(deaths) AS highest_num_deaths, max(recovered) AS highest_num_recovered
FROM r WHERE period IN ('winter2020', 'spring2020') AND deaths > 1500
GROUP BY country_region
ORDER BY highest_num_recovered DESC NULLS LAST, highest_num_deaths DESC NULLS LAST, country_region LIMIT 10"""

COMPARE_PEAKS_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, max(active) AS highest_num_active
FROM r WHERE period IN ('summer2020', 'fall2020') AND country_region IN ('US', 'India')
GROUP BY country_region ORDER BY highest_num_active DESC NULLS LAST, country_region"""

LOW_RATIO_SINCE_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio
FROM r WHERE (period = 'fall2020' OR (period = 'summer2020' AND report_time >= TIMESTAMP '2020-06-24 00:00:00'))
  AND case_fatality_ratio > 0
GROUP BY country_region ORDER BY avg_case_fatality_ratio, country_region LIMIT 10"""

LOW_MEAN_RATE_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(rate) AS avg_incident_rate
FROM r WHERE period IN ('winter2020', 'spring2020') AND rate > 0
GROUP BY country_region ORDER BY avg_incident_rate, country_region LIMIT 10"""

LOW_MEAN_NO_DEATHS_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(confirmed) AS avg_confirmed
FROM r WHERE period IN ('winter2021', 'spring2021') AND confirmed > 0 AND deaths = 0
GROUP BY country_region ORDER BY avg_confirmed, country_region LIMIT 10"""

LOW_MEAN_RATIO_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio
FROM r WHERE period IN ('winter2021', 'spring2021') AND case_fatality_ratio > 0
GROUP BY country_region ORDER BY avg_case_fatality_ratio, country_region LIMIT 5"""

TOP_MEAN_SINCE_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, lat_ AS lat, long__ AS long, avg(deaths) AS average_deaths
FROM r WHERE period = 'spring2021' OR (period = 'winter2021' AND report_time >= TIMESTAMP '2021-01-21 00:00:00')
GROUP BY country_region, lat_, long__
ORDER BY average_deaths DESC NULLS LAST, country_region, lat NULLS LAST, long NULLS LAST LIMIT 15"""

TOP_TWO_MEANS_SQL = f"""WITH r AS ({REPORT_ROWS_SQL})
SELECT country_region, avg(case_fatality_ratio) AS avg_case_fatality, avg(active) AS avg_active_cases
FROM r WHERE period = 'spring2021' AND case_fatality_ratio >= 3.5 AND active > 0
GROUP BY country_region ORDER BY avg_case_fatality DESC NULLS LAST, country_region LIMIT 10"""
