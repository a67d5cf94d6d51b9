"""Rules that single out census lines, derived from the lines themselves.

Editing a census profile needs rules that select one line each, such as "label is Male and estimate
is 1,204". Written by hand they break with every new release. Here each line gets the shortest rule
of ``MEASURES`` tests that selects it and no other line of its geography and profile.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import edge_trim, number_text_to_decimal
from shoal.sources.versions import store_run
from shoal.tables import read_table

PROFILE = ["geo_name", "profile"]
MEASURES = ["estimate", "error_margin", "percent"]


def measured_lines(census: DataFrame) -> DataFrame:
    """Lines with at least one measure, of all geographies; labels trimmed, measures as decimals."""
    return census.select(
        *PROFILE, "line_no", edge_trim(F.col("label")).alias("label"),
        number_text_to_decimal(F.col("estimate")).alias("estimate"),
        number_text_to_decimal(F.col("margin_of_error")).alias("error_margin"),
        number_text_to_decimal(F.col("percent")).alias("percent"),
    ).where(F.coalesce(*MEASURES).isNotNull())


def derive_rules(lines: DataFrame) -> DataFrame:
    """The shortest rule for each line: its label and the measures to test (NULL: not tested).

    ``tests`` is the number of columns tested, 0 if no rule singles the line out. A rule cannot test
    a measure that the line lacks, since NULL equals nothing.
    """
    columns = ["label", *MEASURES]
    tests = F
    for n in range(1, len(columns) + 1):
        tested = columns[:n]
        same = F.count(F.lit(1)).over(Window.partitionBy(*PROFILE, *tested))
        alone = reduce(and_, [F.col(c).isNotNull() for c in tested], same == 1)
        tests = tests.when(alone, F.lit(n))
    rules = lines.withColumn("tests", tests.otherwise(F.lit(0)))
    return rules.select(*PROFILE, "line_no", "label",
                        *[F.when(F.col("tests") >= n, F.col(m)).alias(m) for n, m in enumerate(MEASURES, 2)], "tests")


def misfit_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply every rule to ``lines`` and return those that do not select exactly their own line,
    with the number of lines selected."""
    line = lines.select(*PROFILE, "label", F.col("line_no").alias("selected"), *[F.col(m).alias(f"line_{m}") for m in MEASURES])
    fits = reduce(and_, [F.col(m).isNull() | F.coalesce(F.col(m) == F.col(f"line_{m}"), F.lit(False)) for m in MEASURES])
    usable = rules.where(F.col("tests") > 0)
    selected = usable.join(line, [*PROFILE, "label"]).where(fits).groupBy(*PROFILE, "line_no").agg(
        F.count(F.lit(1)).alias("lines"), F.bool_or(F.col("selected") == F.col("line_no")).alias("own"))
    checked = rules.join(selected, [*PROFILE, "line_no"], "left")
    exact = F.coalesce((F.col("lines") == 1) & F.col("own"), F.lit(False))
    return checked.where(~exact).select(*rules.columns, F.coalesce("lines", F.lit(0)).alias("lines"))


def derive_profile_rules(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The shortest rule for every census line with a measure.

    Stores ``profile_rules``, and ``misfit_rules`` with each rule that does not select exactly its line.
    """
    lines = measured_lines(read_table(spark, root, "census_profiles"))
    rules = derive_rules(lines)
    return store_run(spark, "profile-rules", {"profile_rules": rules, "misfit_rules": misfit_rules(lines, rules)},
                     store)["profile_rules"]


PROFILE_RULES_SQL = r"""
WITH lines AS (
  SELECT * FROM (
    SELECT geo_name, profile, line_no, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
      TRY_CAST(nullif(regexp_replace(estimate, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS estimate,
      TRY_CAST(nullif(regexp_replace(margin_of_error, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS error_margin,
      TRY_CAST(nullif(regexp_replace(percent, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS percent
    FROM census_profiles)
  WHERE coalesce(estimate, error_margin, percent) IS NOT NULL),
matches AS (
  SELECT a.geo_name, a.profile, a.line_no, a.label, a.estimate, a.error_margin, a.percent,
    count(*) AS n1,
    count(*) FILTER (a.estimate = b.estimate) AS n2,
    count(*) FILTER (a.estimate = b.estimate AND a.error_margin = b.error_margin) AS n3,
    count(*) FILTER (a.estimate = b.estimate AND a.error_margin = b.error_margin AND a.percent = b.percent) AS n4
  FROM lines a JOIN lines b USING (geo_name, profile, label) GROUP BY ALL),
ranked AS (
  SELECT *, CASE WHEN n1 = 1 THEN 1 WHEN n2 = 1 THEN 2 WHEN n3 = 1 THEN 3 WHEN n4 = 1 THEN 4 ELSE 0 END AS tests
  FROM matches)
SELECT geo_name, profile, line_no, label, CASE WHEN tests >= 2 THEN estimate END,
  CASE WHEN tests >= 3 THEN error_margin END, CASE WHEN tests >= 4 THEN percent END, tests
FROM ranked"""
