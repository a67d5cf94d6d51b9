"""Case trends from the daily reports: new cases per country, and state totals beside the census.

Reports hold cumulative counts per place. A place is a pair of coordinates; rows without usable
coordinates (missing, or both 0) are told apart by state and county text. Counts are first reduced
to the highest per place (and day), so repeated rows and files loaded twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.states import US_STATE_NAMES, is_us
from shoal.functions.text import edge_trim, number_text_to_decimal
from shoal.operators.resolution import is_located
from shoal.sources.periods import file_date
from shoal.tables import read_table

PLACE = ["place_latitude", "place_longitude", "place_state", "place_county"]


def coordinates() -> tuple[Column, Column]:
    """Latitude and longitude of a report row, whichever of the two header versions names them."""
    return F.coalesce("lat", "latitude"), F.coalesce("long_", "longitude")


def with_place(reports: DataFrame) -> DataFrame:
    """Add the ``PLACE`` columns, equal for rows of one country (or state) that describe one place."""
    latitude, longitude = coordinates()
    located = is_located(latitude, longitude)
    return reports.withColumns({
        "place_latitude": F.when(located, latitude), "place_longitude": F.when(located, longitude),
        "place_state": F.when(~located, F.col("province_state")), "place_county": F.when(~located, F.col("admin2"))})


def _increase(total: str, earlier) -> Column:
    """A place's total minus its previous one, however old; the first total counts whole."""
    previous = F.last(total, ignorenulls=True).over(earlier)
    return F.col(total) - F.coalesce(previous, F.lit(0))


def daily_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """New confirmed cases and deaths per country and report date, with the mean of new cases over
    the seven calendar days up to that date.

    Corrections of earlier counts give negative numbers, which stay. Reports whose file name holds
    no date are left out.
    """
    reports = with_place(read_table(spark, root, "daily_reports")).select(
        edge_trim(F.col("country_region")).alias("country"), file_date(F.col("source_file")).alias("report_date"),
        *PLACE, "confirmed", "deaths").where(F.col("report_date").isNotNull())
    totals = reports.groupBy("country", *PLACE, "report_date").agg(
        F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"))
    earlier = Window.partitionBy("country", *PLACE).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    increases = totals.select("country", "report_date", _increase("confirmed", earlier).alias("confirmed"),
                              _increase("deaths", earlier).alias("deaths"))
    days = increases.groupBy("country", "report_date").agg(
        F.coalesce(F.sum("confirmed"), F.lit(0)).alias("new_confirmed"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("new_deaths"))
    week = Window.partitionBy("country").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    return days.withColumn("confirmed_7_day_mean", F.sum("new_confirmed").over(week) / F.lit(7.0))


DAILY_NEW_CASES_SQL = r"""
WITH reports AS (
  SELECT regexp_replace(country_region, '^\s+|\s+$', '', 'g') AS country,
    CAST(try_strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) AS report_date,
    coalesce(lat, latitude) AS y, coalesce(long_, longitude) AS x, province_state, admin2, confirmed, deaths
  FROM daily_reports),
places AS (
  SELECT country, report_date, confirmed, deaths,
    CASE WHEN y IS NULL OR x IS NULL OR (y = 0 AND x = 0) THEN ROW(NULL, NULL, province_state, admin2)
         ELSE ROW(y + 0.0, x + 0.0, NULL, NULL) END AS place
  FROM reports WHERE report_date IS NOT NULL),
totals AS (
  SELECT country, place, report_date, max(confirmed) AS confirmed, max(deaths) AS deaths FROM places GROUP BY ALL),
increases AS (
  SELECT country, report_date,
    confirmed - coalesce(last_value(confirmed IGNORE NULLS) OVER earlier, 0) AS confirmed,
    deaths - coalesce(last_value(deaths IGNORE NULLS) OVER earlier, 0) AS deaths
  FROM totals
  WINDOW earlier AS (PARTITION BY country, place ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
days AS (
  SELECT country, report_date, coalesce(sum(confirmed), 0) AS new_confirmed, coalesce(sum(deaths), 0) AS new_deaths
  FROM increases GROUP BY country, report_date)
SELECT country, report_date, new_confirmed::BIGINT, new_deaths::BIGINT,
  (SELECT sum(w.new_confirmed) FROM days w WHERE w.country = d.country
   AND w.report_date BETWEEN d.report_date - 6 AND d.report_date) / 7.0
FROM days d"""

# Column of the state profile -> (census profile, line label, measure).
CENSUS_FIGURES = {
    "population": ("demographics", "Total population", "estimate"),
    "median_income": ("economics", "Median household income (dollars)", "estimate"),
    "unemployment_rate": ("economics", "Unemployment Rate", "estimate"),
    "rent_burden_percent": ("housing", "35.0 percent or more", "percent"),
}


def _first_figure(profile: str, label: str, measure: str) -> Column:
    """The measure on the first line of that label, also if it is NULL there."""
    line = F.when((F.col("profile") == profile) & (edge_trim(F.col("label")) == label), F.col("line_no"))
    return F.min_by(number_text_to_decimal(F.col(measure)), line).cast("double")


def _state_key(text: Column) -> Column:
    """Upper-case state name for a name or postal code."""
    names = F.create_map(*[F.lit(x) for code, name in US_STATE_NAMES.items() for x in (code, name.upper())])
    key = F.upper(edge_trim(text))
    return F.coalesce(F.try_element_at(names, key), key)


def state_case_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per state of the census: population, median income, unemployment and rent burden,
    with the state's confirmed cases and deaths.

    A US report row belongs to the state that its ``province_state``, or the part after the last
    comma, names or abbreviates. The totals add up the highest count of each place.
    """
    states = (read_table(spark, root, "census_profiles").where(F.col("geo_name") != "United States")
              .groupBy(F.col("geo_name").alias("state"))
              .agg(*[_first_figure(*figure).alias(name) for name, figure in CENSUS_FIGURES.items()]))
    highest = [F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths")]
    places = (with_place(read_table(spark, root, "daily_reports").where(is_us(F.col("country_region"))))
              .groupBy("province_state", *PLACE).agg(*highest))
    after_comma = F.substring_index("province_state", ",", -1)
    keys = F.array_distinct(F.array(_state_key(F.col("province_state")), _state_key(after_comma)))
    totals = (places.withColumn("key", F.explode(keys)).groupBy("key", *PLACE).agg(*highest)
              .groupBy("key").agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")))
    joined = states.join(totals, _state_key(F.col("state")) == F.col("key"), "left")
    confirmed = F.coalesce("confirmed", F.lit(0))
    return joined.select("state", *CENSUS_FIGURES, confirmed.alias("confirmed"),
                         F.coalesce("deaths", F.lit(0)).alias("deaths"),
                         (F.try_divide(confirmed, F.col("population")) * 100000).alias("cases_per_100k"))


STATE_CASE_PROFILE_SQL = rf"""
WITH codes AS (
  SELECT * FROM (VALUES {", ".join(f"('{code}', '{name.upper()}')" for code, name in US_STATE_NAMES.items())}) t(code, name)),
figures AS (
  SELECT geo_name, profile, line_no, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
    TRY_CAST(nullif(regexp_replace(estimate, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS estimate,
    TRY_CAST(nullif(regexp_replace(percent, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS percent
  FROM census_profiles),
first_lines AS (
  SELECT * FROM figures QUALIFY row_number() OVER (PARTITION BY geo_name, profile, label ORDER BY line_no) = 1),
states AS (
  SELECT geo_name, upper(trim(geo_name)) AS name,
    max(estimate) FILTER (profile = 'demographics' AND label = 'Total population') AS population,
    max(estimate) FILTER (profile = 'economics' AND label = 'Median household income (dollars)') AS median_income,
    max(estimate) FILTER (profile = 'economics' AND label = 'Unemployment Rate') AS unemployment_rate,
    max(percent) FILTER (profile = 'housing' AND label = '35.0 percent or more') AS rent_burden_percent
  FROM first_lines WHERE geo_name <> 'United States' GROUP BY geo_name),
reports AS (
  SELECT upper(trim(province_state)) AS whole, upper(trim(split_part(province_state, ',', -1))) AS part,
    province_state, admin2, coalesce(lat, latitude) AS y, coalesce(long_, longitude) AS x, confirmed, deaths
  FROM daily_reports WHERE upper(trim(country_region)) = 'US'),
places AS (
  SELECT s.geo_name, max(r.confirmed) AS confirmed, max(r.deaths) AS deaths
  FROM states s LEFT JOIN codes c ON c.name = s.name
  JOIN reports r ON r.whole IN (s.name, c.code) OR r.part IN (s.name, c.code)
  GROUP BY s.geo_name, CASE WHEN y IS NULL OR x IS NULL OR (y = 0 AND x = 0)
    THEN ROW(NULL, NULL, province_state, admin2) ELSE ROW(y + 0.0, x + 0.0, NULL, NULL) END),
totals AS (SELECT geo_name, sum(confirmed) AS confirmed, sum(deaths) AS deaths FROM places GROUP BY geo_name)
SELECT geo_name, population, median_income, unemployment_rate, rent_burden_percent,
  coalesce(confirmed, 0)::BIGINT, coalesce(deaths, 0)::BIGINT,
  CASE WHEN population <> 0 THEN coalesce(confirmed, 0) / population * 100000 END
FROM states LEFT JOIN totals USING (geo_name)"""
