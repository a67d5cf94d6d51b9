"""Which census shares go along with high case and death rates across the states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import edge_trim, number_text_to_decimal
from shoal.plans.case_trends import STATE_CASE_PROFILE_SQL, state_case_profile
from shoal.tables import read_table

LINE = ["profile", "line_no", "label"]


def mean_rank(value: str) -> Column:
    """Rank of ``value`` among the states of a census line; equal values share their mean rank."""
    below = F.rank().over(Window.partitionBy(*LINE).orderBy(value))
    return below + (F.count(F.lit(1)).over(Window.partitionBy(*LINE, value)) - 1) / 2


def rank_correlations(shares: DataFrame, rates: DataFrame) -> DataFrame:
    """Spearman's correlation between the ``percent`` of each census line and the states' rates.

    ``shares`` has ``state``, the columns of ``LINE`` and ``percent``; ``rates`` has ``state, case_rate,
    death_rate``. A correlation is NULL where one side is the same in all states of a line.
    """
    joined = shares.where(F.col("percent").isNotNull()).join(rates, "state")
    measures = ["percent", "case_rate", "death_rate"]
    ranked = joined.select(*LINE, *[mean_rank(name).alias(name) for name in measures])

    def correlation(name: str) -> Column:
        return F.try_divide(F.covar_pop("percent", name), F.stddev_pop("percent") * F.stddev_pop(name))

    return ranked.groupBy(*LINE).agg(F.count("*").alias("states"), correlation("case_rate").alias("case_correlation"),
                                     correlation("death_rate").alias("death_correlation"))


def rank_census_factors(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlations of every census line that has a percent in some state.

    States without population are left out, and so is a percent that only repeats its estimate.
    """
    rates = state_case_profile(spark, root).where(F.col("population") > 0).select(
        "state", (F.col("confirmed") / F.col("population")).alias("case_rate"), (F.col("deaths") / F.col("population")).alias("death_rate"))
    percent, estimate = number_text_to_decimal(F.col("percent")), number_text_to_decimal(F.col("estimate"))
    shares = read_table(spark, root, "census_profiles").select(
        F.col("geo_name").alias("state"), "profile", F.col("line_no").cast("int").alias("line_no"), edge_trim(F.col("label")).alias("label"),
        F.when(~percent.eqNullSafe(estimate), percent).alias("percent")).distinct()
    return rank_correlations(shares, rates)


CENSUS_FACTORS_SQL = rf"""
WITH case_profile(state, population, income, unemployment, burden, confirmed, deaths, per_100k) AS ({STATE_CASE_PROFILE_SQL}),
lines AS (
  SELECT DISTINCT geo_name AS state, profile, line_no, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
    TRY_CAST(nullif(regexp_replace(percent, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS percent,
    TRY_CAST(nullif(regexp_replace(estimate, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS estimate
  FROM census_profiles),
shares AS (
  SELECT state, profile, line_no, label, percent, confirmed / population AS cases, deaths / population AS deaths
  FROM lines JOIN case_profile USING (state) WHERE population > 0 AND percent IS NOT NULL AND percent IS DISTINCT FROM estimate),
ranks AS (
  SELECT a.profile, a.line_no, a.label, a.state, sum((b.percent < a.percent)::INT + (b.percent <= a.percent)::INT) AS p,
    sum((b.cases < a.cases)::INT + (b.cases <= a.cases)::INT) AS c, sum((b.deaths < a.deaths)::INT + (b.deaths <= a.deaths)::INT) AS d
  FROM shares a JOIN shares b USING (profile, line_no, label) GROUP BY ALL)
SELECT profile, line_no::INT, label, count(*), CASE WHEN min(p) < max(p) AND min(c) < max(c) THEN corr(p, c) END,
  CASE WHEN min(p) < max(p) AND min(d) < max(d) THEN corr(p, d) END
FROM ranks GROUP BY profile, line_no, label"""
