"""Allocation reports: spread a case total or rate over census shares.

Every report has the shape ``label, value`` where ``value = percent / divisor * total`` for the
census lines of one section. The total is a scalar computed from the case facts: a sum over a
day range, or a population scaled by the mean rate at the latest report time. Scalars are
``DataFrame.scalar()`` subqueries, evaluated once; no cross join is formed.

Facts come either from the case mart (``mart`` reports) or from the repaired mart after location
resolution (``repaired`` reports). A fact is US when its location's country is exactly 'US';
the test is a semi join on location ids, so repeated location rows never repeat facts. Day
bounds are inclusive, 00:00:00 to 23:59:59. Arithmetic is in double precision.

"The mean at the latest time of some facts" is one aggregation per report time: facts are grouped
by ``last_update`` with a flag for the facts of interest and the means of all facts; the latest
flagged time's row holds the answer. Each report therefore reads the fact table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.plans.case_mart import case_mart
from shoal.plans.census import CENSUS_LINES_SQL, us_census_lines
from shoal.plans.locations import RESOLUTION_CTES_SQL, repaired_mart


def day_range(col: Column, first_day: str, last_day: str) -> Column:
    """``col`` between ``first_day 00:00:00`` and ``last_day 23:59:59`` inclusive."""
    lo = F.lit(f"{first_day} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{last_day} 23:59:59").cast("timestamp_ntz")
    return col.between(lo, hi)


def facts_at(cases: DataFrame, locations: DataFrame, where: Column) -> DataFrame:
    """Facts whose location satisfies ``where`` (a semi join on location id)."""
    ids = locations.where(where).select(F.col("id").alias("location_id"))
    return cases.join(ids, "location_id", "left_semi")


def total_in(facts: DataFrame, column: str, first_day: str, last_day: str) -> Column:
    """Sum of ``column`` over facts in the inclusive day range, as a scalar."""
    return facts.where(day_range(F.col("last_update"), first_day, last_day)).agg(F.sum(column)).scalar()


def means_at_latest(cases: DataFrame, locations: DataFrame, where: Column, columns: list[str],
                    window: tuple[str, str] | None = None) -> DataFrame:
    """One row: the means of ``columns`` over all facts stamped with the latest time of the facts
    whose location satisfies ``where`` (optionally only times within the inclusive day ``window``).
    No row when no such fact exists."""
    facts = cases if window is None else cases.where(day_range(F.col("last_update"), *window))
    ids = locations.where(where).select(F.col("id").alias("_flagged")).distinct()
    flagged = facts.join(ids, facts["location_id"] == ids["_flagged"], "left")
    per_time = flagged.groupBy("last_update").agg(
        F.max(F.col("_flagged").isNotNull().cast("int")).alias("_has"), *[F.avg(c).alias(c) for c in columns])
    return per_time.where(F.col("_has") == 1).orderBy(F.desc("last_update")).limit(1).select(*columns)


def line_estimate(lines: DataFrame, profile: str, label: str) -> Column:
    """The estimate of the line ``label`` of ``profile``, as a scalar."""
    return lines.where((F.col("profile") == profile) & (F.col("label") == label)).agg(F.max("estimate")).scalar()


def spread(lines: DataFrame, profile: str, section: str, factor: Column, divisor: float = 100.0,
           require_percent: bool = False) -> DataFrame:
    """``label, value = percent / divisor * factor`` for the lines of one section."""
    rows = lines.where((F.col("profile") == profile) & (F.col("section") == section))
    if require_percent:
        rows = rows.where(F.col("percent").isNotNull())
    value = F.col("percent").cast("double") / F.lit(divisor) * factor.cast("double")
    return rows.select("label", value.alias("value"))


def _us(col: str = "country") -> Column:
    return F.col(col) == F.lit("US")


def _population(lines: DataFrame) -> Column:
    return line_estimate(lines, "demographics", "Total population").cast("double")


def allocate_rate(spark: SparkSession, root: str) -> DataFrame:
    """US population affected at the mean incident rate of the latest US time on 2021-04-14, spread
    over shares of household income spent on gross rent."""
    locations, cases = case_mart(spark, root)
    lines = us_census_lines(spark, root)
    rate = means_at_latest(cases, locations, _us(), ["incident_rate"], ("2021-04-14", "2021-04-14")).scalar()
    factor = rate / F.lit(100000.0) * _population(lines)
    return spread(lines, "housing", "GROSS RENT AS A PERCENTAGE OF HOUSEHOLD INCOME (GRAPI)", factor,
                  require_percent=True)


def allocate_rate_chain(spark: SparkSession, root: str) -> DataFrame:
    """Projected US deaths (mean fatality ratio times affected population at the latest US time on
    2021-04-14) spread over race shares."""
    locations, cases = case_mart(spark, root)
    lines = us_census_lines(spark, root)
    at = means_at_latest(cases, locations, _us(), ["case_fatality_ratio", "incident_rate"],
                         ("2021-04-14", "2021-04-14"))
    cfr, rate = at.select("case_fatality_ratio").scalar(), at.select("incident_rate").scalar()
    factor = cfr / F.lit(100.0) * rate / F.lit(100000.0) * _population(lines)
    return spread(lines, "demographics", "RACE", factor)


def allocate_day_total(spark: SparkSession, root: str) -> DataFrame:
    """US active cases of 2021-01-10 spread over Hispanic-origin shares."""
    locations, cases = case_mart(spark, root)
    lines = us_census_lines(spark, root)
    total = total_in(facts_at(cases, locations, _us()), "active", "2021-01-10", "2021-01-10")
    return spread(lines, "demographics", "HISPANIC OR LATINO AND RACE", total)


def allocate_scaled_total(spark: SparkSession, root: str) -> DataFrame:
    """US confirmed totals of 2021-01-01 to 2021-04-14 (every daily snapshot counted), times the
    employed population, spread over income shares, highest first."""
    locations, cases = case_mart(spark, root)
    lines = us_census_lines(spark, root)
    total = total_in(facts_at(cases, locations, _us()), "confirmed", "2021-01-01", "2021-04-14")
    workers = line_estimate(lines, "economics", "Civilian employed population 16 years and over")
    out = spread(lines, "economics", "INCOME AND BENEFITS (IN 2019 INFLATION-ADJUSTED DOLLARS)",
                 total.cast("double") * workers.cast("double"))
    return out.orderBy(F.desc_nulls_last("value"))


def allocate_raw_percent(spark: SparkSession, root: str) -> DataFrame:
    """US deaths on 2020-12-31 times ancestry percents (the percent is not divided by 100)."""
    locations, cases = case_mart(spark, root)
    lines = us_census_lines(spark, root)
    total = total_in(facts_at(cases, locations, _us()), "deaths", "2020-12-31", "2020-12-31")
    return spread(lines, "social", "ANCESTRY", total, divisor=1.0)


def allocate_regional_rate(spark: SparkSession, root: str, population_share: float = 8.74) -> DataFrame:
    """Texas's affected population (``population_share`` percent of the US) at the mean incident rate
    of the latest Texas time, spread over gross-rent shares. Uses the repaired mart."""
    locations, cases = repaired_mart(spark, root)
    lines = us_census_lines(spark, root)
    rate = means_at_latest(cases, locations, _us() & (F.col("state") == F.lit("Texas")), ["incident_rate"]).scalar()
    factor = rate / F.lit(100000.0) * _population(lines) * F.lit(population_share) / F.lit(100.0)
    return spread(lines, "housing", "GROSS RENT", factor, require_percent=True)


def allocate_month_total(spark: SparkSession, root: str) -> DataFrame:
    """US confirmed totals of January 2021 spread over educational-attainment shares, lowest first.
    Uses the repaired mart."""
    locations, cases = repaired_mart(spark, root)
    lines = us_census_lines(spark, root)
    total = total_in(facts_at(cases, locations, _us()), "confirmed", "2021-01-01", "2021-01-31")
    out = spread(lines, "social", "EDUCATIONAL ATTAINMENT", total, require_percent=True)
    return out.orderBy(F.asc_nulls_last("value"))


def allocate_period_total(spark: SparkSession, root: str) -> DataFrame:
    """US deaths of 2021-01-01 to 2021-04-14 spread over age shares, highest first. Uses the
    repaired mart."""
    locations, cases = repaired_mart(spark, root)
    lines = us_census_lines(spark, root)
    total = total_in(facts_at(cases, locations, _us()), "deaths", "2021-01-01", "2021-04-14")
    out = spread(lines, "demographics", "SEX AND AGE", total, require_percent=True)
    return out.orderBy(F.desc_nulls_last("value"))


# Reference SQL (DuckDB), continuing the resolution CTEs (``cases``/``locations`` are the mart,
# ``repaired``/``resolved`` the repaired mart).
_REPORT_CTES_SQL = f"""{RESOLUTION_CTES_SQL},
lines AS ({CENSUS_LINES_SQL}),
pop AS (SELECT max(estimate)::DOUBLE AS pop FROM lines WHERE profile = 'demographics' AND label = 'Total population'),
us_cases AS (SELECT * FROM cases WHERE location_id IN (SELECT id FROM locations WHERE country = 'US')),
us_repaired AS (SELECT * FROM repaired WHERE location_id IN (SELECT id FROM resolved WHERE country = 'US')),
t_us AS (SELECT max(last_update) AS t FROM us_cases
  WHERE last_update BETWEEN TIMESTAMP '2021-04-14 00:00:00' AND TIMESTAMP '2021-04-14 23:59:59')"""

ALLOCATE_RATE_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * ((SELECT avg(incident_rate) FROM cases WHERE last_update = (SELECT t FROM t_us))
  / 100000 * (SELECT pop FROM pop)) AS value
FROM lines WHERE profile = 'housing' AND section = 'GROSS RENT AS A PERCENTAGE OF HOUSEHOLD INCOME (GRAPI)'
  AND percent IS NOT NULL"""

ALLOCATE_RATE_CHAIN_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * (
  (SELECT avg(case_fatality_ratio) FROM cases WHERE last_update = (SELECT t FROM t_us)) / 100
  * (SELECT avg(incident_rate) FROM cases WHERE last_update = (SELECT t FROM t_us)) / 100000
  * (SELECT pop FROM pop)) AS value
FROM lines WHERE profile = 'demographics' AND section = 'RACE'"""

ALLOCATE_DAY_TOTAL_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * (SELECT sum(active) FROM us_cases
  WHERE last_update BETWEEN TIMESTAMP '2021-01-10 00:00:00' AND TIMESTAMP '2021-01-10 23:59:59')::DOUBLE AS value
FROM lines WHERE profile = 'demographics' AND section = 'HISPANIC OR LATINO AND RACE'"""

ALLOCATE_SCALED_TOTAL_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * ((SELECT sum(confirmed) FROM us_cases
  WHERE last_update BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-04-14 23:59:59')::DOUBLE
  * (SELECT max(estimate) FROM lines WHERE profile = 'economics'
     AND label = 'Civilian employed population 16 years and over')::DOUBLE) AS value
FROM lines WHERE profile = 'economics' AND section = 'INCOME AND BENEFITS (IN 2019 INFLATION-ADJUSTED DOLLARS)'
ORDER BY value DESC NULLS LAST"""

ALLOCATE_RAW_PERCENT_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE * (SELECT sum(deaths) FROM us_cases
  WHERE last_update BETWEEN TIMESTAMP '2020-12-31 00:00:00' AND TIMESTAMP '2020-12-31 23:59:59')::DOUBLE AS value
FROM lines WHERE profile = 'social' AND section = 'ANCESTRY'"""

ALLOCATE_REGIONAL_RATE_SQL = f"""WITH {_REPORT_CTES_SQL},
t_tx AS (SELECT max(last_update) AS t FROM repaired
  WHERE location_id IN (SELECT id FROM resolved WHERE country = 'US' AND state = 'Texas'))
SELECT label, percent::DOUBLE / 100 * ((SELECT avg(incident_rate) FROM repaired WHERE last_update = (SELECT t FROM t_tx))
  / 100000 * (SELECT pop FROM pop) * 8.74 / 100) AS value
FROM lines WHERE profile = 'housing' AND section = 'GROSS RENT' AND percent IS NOT NULL"""

ALLOCATE_MONTH_TOTAL_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * (SELECT sum(confirmed) FROM us_repaired
  WHERE last_update BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-01-31 23:59:59')::DOUBLE AS value
FROM lines WHERE profile = 'social' AND section = 'EDUCATIONAL ATTAINMENT' AND percent IS NOT NULL
ORDER BY value NULLS LAST"""

ALLOCATE_PERIOD_TOTAL_SQL = f"""WITH {_REPORT_CTES_SQL}
SELECT label, percent::DOUBLE / 100 * (SELECT sum(deaths) FROM us_repaired
  WHERE last_update BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-04-14 23:59:59')::DOUBLE AS value
FROM lines WHERE profile = 'demographics' AND section = 'SEX AND AGE' AND percent IS NOT NULL
ORDER BY value DESC NULLS LAST"""
