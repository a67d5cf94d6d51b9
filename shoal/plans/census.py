"""Census profile lines: typed measures and the section each line sits in.

A census profile is a list of lines (``line_no`` order) per geography. Measures are printed
text: thousands separators, '±', '%', '(X)', '*****'. Cleaning keeps only digits and '.', so
signs vanish; empty text becomes NULL; the rest is read as ``decimal(38,9)``. A percent that only
repeats the estimate is cleared.

A *heading* line has estimate, margin of error and percent all empty or NULL. Headings hold no
figures, so they only name the section of the lines below them. The *section* of a line is the trimmed label of the nearest heading strictly before it in the same profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import edge_trim, number_text_to_decimal
from shoal.tables import read_table


def _empty(col: str):
    return F.coalesce(F.col(col) == F.lit(""), F.lit(True))


def census_lines(census: DataFrame, geo_name: str = "United States") -> DataFrame:
    """Cleaned lines of one geography, without headings: profile, line_no, label, section and the four measures."""
    rows = census.where(F.col("geo_name") == geo_name)
    heading = _empty("estimate") & _empty("margin_of_error") & _empty("percent")
    label = edge_trim(F.col("label"))
    earlier = Window.partitionBy("profile").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    estimate = number_text_to_decimal(F.col("estimate"))
    percent = number_text_to_decimal(F.col("percent"))
    return rows.select(
        "profile",
        "line_no",
        label.alias("label"),
        F.last(F.when(heading, label), ignorenulls=True).over(earlier).alias("section"),
        estimate.alias("estimate"),
        number_text_to_decimal(F.col("margin_of_error")).alias("error_margin"),
        F.when(percent == estimate, F.lit(None).cast("decimal(38,9)")).otherwise(percent).alias("percent"),
        number_text_to_decimal(F.col("percent_margin_of_error")).alias("error_margin_percent"),
        heading.alias("_heading"),
    ).where(~F.col("_heading")).drop("_heading")


def us_census_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned United States census lines of ``census_profiles`` under ``root``."""
    return census_lines(read_table(spark, root, "census_profiles"))


CENSUS_LINES_SQL = r"""SELECT profile, line_no, label, section, estimate, error_margin,
  CASE WHEN percent = estimate THEN NULL ELSE percent END AS percent, error_margin_percent
FROM (
  SELECT profile, line_no, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
    last_value(CASE WHEN coalesce(estimate, '') = '' AND coalesce(margin_of_error, '') = '' AND coalesce(percent, '') = ''
                    THEN regexp_replace(label, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
      OVER (PARTITION BY profile ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS section,
    TRY_CAST(nullif(regexp_replace(census_profiles.estimate, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS estimate,
    TRY_CAST(nullif(regexp_replace(margin_of_error, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS error_margin,
    TRY_CAST(nullif(regexp_replace(percent, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9)) AS percent,
    TRY_CAST(nullif(regexp_replace(percent_margin_of_error, '[^0-9.]', '', 'g'), '') AS DECIMAL(38, 9))
      AS error_margin_percent
  FROM census_profiles WHERE geo_name = 'United States'
  QUALIFY NOT (coalesce(estimate, '') = '' AND coalesce(margin_of_error, '') = '' AND coalesce(percent, '') = ''))"""
