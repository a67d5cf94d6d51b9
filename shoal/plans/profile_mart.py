"""The census profile mart: four typed, classified measure tables for one geography.

Per profile: labels are trimmed of edge whitespace; the four measures keep only digits and '.'
and become ``decimal(38,9)`` (empty gives NULL); lines with no estimate, margin and percent are
dropped; the ordered ``classify`` rules set ``category``, ``subcategory1`` and ``subcategory2``;
then a percent equal to the estimate is cleared, exact duplicates collapse, and the ``prune``
rules delete unwanted lines. Rules may test ``parent``, the label a line is listed under (found from
indentation), which tells repeated labels such as "Male" under different groups apart. ``country`` is 'US'; ``subcategory2`` is used by demographics only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import edge_trim, number_text_to_decimal
from shoal.operators.quality import orphan_count, primary_key_report
from shoal.operators.rules import Rule, apply_rules
from shoal.session import run_folder
from shoal.sources.versions import store_run
from shoal.tables import read_table

PROFILES = ("demographics", "housing", "economics", "social")
MART_COLUMNS = ["profile", "country", "category", "subcategory1", "subcategory2", "label", "estimate", "error_margin",
                "percent", "error_margin_percent"]


def _section(category: str, labels: Sequence[str]) -> Rule:
    return Rule(target="category", value=category, labels=tuple(labels))


# Default rules for the census profiles: (classify rules, prune rules) per profile.
DEFAULT_RULES: dict[str, tuple[tuple[Rule, ...], tuple[Rule, ...]]] = {
    "demographics": (
        (
            _section("sex and age", ["Total population", "Male", "Female", "Under 5 years", "5 to 9 years",
                                     "10 to 14 years", "15 to 19 years", "20 to 34 years", "35 to 59 years",
                                     "60 to 74 years", "75 years and over", "Median age (years)",
                                     "18 years and over"]),
            Rule(target="subcategory1", value="sex", labels=("Male", "Female")),
            Rule(target="subcategory1", value="age", column="category", equals="sex and age", reads=("label",)),
            Rule(target="subcategory1", value="sex", labels=("Male", "Female")),
            _section("race", ["One race", "White", "Black or African American", "American Indian and Alaska Native",
                              "Asian", "Native Hawaiian and Other Pacific Islander", "Some other race",
                              "Two or more races"]),
            Rule(target="subcategory1", value="one race", labels=(
                "White", "Black or African American", "American Indian and Alaska Native", "Asian",
                "Native Hawaiian and Other Pacific Islander", "Some other race")),
            Rule(target="subcategory1", value="two or more races", labels=("Two or more races",)),
            _section("hispanic or latino and race", ["Hispanic or Latino (of any race)", "Not Hispanic or Latino"]),
            Rule(target="subcategory2", value="total", labels=("Total population", "18 years and over")),
            Rule(target="subcategory2", value="all ages", column="parent", equals="Total population"),
            Rule(target="subcategory2", value="18 years and over", column="parent", equals="18 years and over"),
        ),
        (Rule(labels=("Total housing units",), delete=True),),
    ),
    "housing": (
        (
            _section("housing occupancy", ["Total housing units", "Occupied housing units", "Vacant housing units",
                                           "Homeowner vacancy rate", "Rental vacancy rate"]),
            _section("gross rent", ["Occupied units paying rent", "Less than $500", "$500 to $999",
                                    "$1,000 to $1,499", "$1,500 to $1,999", "$2,000 or more", "Median (dollars)",
                                    "No rent paid"]),
            _section("gross rent as a percentage of household income",
                     ["Occupied units paying rent (excluding units where GRAPI cannot be computed)",
                      "Less than 15.0 percent", "15.0 to 24.9 percent", "25.0 to 34.9 percent",
                      "35.0 percent or more", "Not computed"]),
            _section("vehicles available", ["No vehicles available", "1 vehicle available",
                                            "2 or more vehicles available"]),
            Rule(target="subcategory1", value="rate", labels=("Homeowner vacancy rate", "Rental vacancy rate")),
        ),
        (Rule(labels=("Not computed",), delete=True),),
    ),
    "economics": (
        (
            _section("employment", ["Population 16 years and over", "In labor force", "Civilian labor force",
                                    "Employed", "Unemployed", "Not in labor force", "Unemployment Rate",
                                    "Civilian employed population 16 years and over"]),
            _section("income", ["Total households", "Less than $10,000", "$10,000 to $24,999",
                                "$25,000 to $49,999", "$50,000 to $99,999", "$100,000 to $199,999",
                                "$200,000 or more", "Median household income (dollars)",
                                "Mean household income (dollars)"]),
            _section("health insurance", ["With health insurance coverage", "No health insurance coverage"]),
            Rule(target="subcategory1", value="household income", column="category", equals="income"),
        ),
        (),
    ),
    "social": (
        (
            _section("households by type", ["Total households", "Married-couple household",
                                            "Householder living alone"]),
            _section("educational attainment", ["Population 25 years and over", "Less than 9th grade",
                                                "High school graduate (includes equivalency)",
                                                "Some college, no degree", "Bachelor's degree",
                                                "Graduate or professional degree"]),
            _section("ancestry", ["Total population", "Arvelian", "Dunmaric", "Ostrelish", "Quillanese", "Sorvic",
                                  "Other ancestries"]),
            _section("language", ["English only", "Language other than English",
                                  'Speak English less than "very well"']),
            _section("computers and internet", ["With a computer", "With a broadband Internet subscription"]),
            Rule(target="subcategory1", value="ancestry", column="category", equals="ancestry"),
        ),
        (),
    ),
}


def with_parent(lines: DataFrame) -> DataFrame:
    """Add ``parent``: the trimmed label of the nearest earlier line (same geography and profile)
    that is indented less, i.e. the line this one is listed under; NULL for top-level lines.

    A profile is a printed page of a few hundred lines, so each line looks through all earlier ones.
    """
    raw = F.col("label")
    indent = F.length(raw) - F.length(F.regexp_replace(raw, r"(?U)^\s+", ""))
    earlier = (Window.partitionBy("geo_name", "profile").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = lines.withColumn("_indent", indent)
    rows = rows.withColumn("_earlier", F.collect_list(F.struct("_indent", edge_trim(raw).alias("label"))).over(earlier))
    above = F.filter("_earlier", lambda line: line["_indent"] < F.col("_indent"))
    return rows.withColumn("parent", F.try_element_at(above, F.lit(-1))["label"]).drop("_indent", "_earlier")


def clean_profile(lines: DataFrame, profile: str) -> DataFrame:
    """Typed lines of one profile before classification (heading lines dropped), with ``parent``."""
    rows = with_parent(lines.where(F.col("profile") == profile)).select(
        F.lit(profile).alias("profile"),
        F.lit("US").alias("country"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("subcategory1"),
        F.lit(None).cast("string").alias("subcategory2"),
        edge_trim(F.col("label")).alias("label"),
        number_text_to_decimal(F.col("estimate")).alias("estimate"),
        number_text_to_decimal(F.col("margin_of_error")).alias("error_margin"),
        number_text_to_decimal(F.col("percent")).alias("percent"),
        number_text_to_decimal(F.col("percent_margin_of_error")).alias("error_margin_percent"),
        "parent",
    )
    return rows.dropna(how="all", subset=["estimate", "error_margin", "percent"])


def classify_profile(lines: DataFrame, profile: str, classify: Sequence[Rule], prune: Sequence[Rule]) -> DataFrame:
    """One profile table: clean, classify, clear repeated percents, prune, collapse copies."""
    rows = apply_rules(clean_profile(lines, profile), classify)
    rows = rows.withColumn("percent", F.when(F.col("percent") == F.col("estimate"), F.lit(None).cast("decimal(38,9)"))
                           .otherwise(F.col("percent")))
    rows = apply_rules(rows, prune)
    if profile != "demographics":
        rows = rows.withColumn("subcategory2", F.lit(None).cast("string"))
    return rows.select(*MART_COLUMNS).distinct()  # equal lines under different parents are copies too


def profile_tables(census: DataFrame, geo_name: str = "United States",
                   rules: Mapping[str, tuple[Sequence[Rule], Sequence[Rule]]] | None = None) -> dict[str, DataFrame]:
    """The four profile tables of ``geo_name``."""
    rules = DEFAULT_RULES if rules is None else rules
    lines = census.where(F.col("geo_name") == geo_name)
    return {p: classify_profile(lines, p, *rules.get(p, ((), ()))) for p in PROFILES}


def profile_checks(table: DataFrame, locations: DataFrame) -> DataFrame:
    """One row: distinct (category, subcategories, label) tuples, rows, and rows whose country is
    not a location country."""
    pk = primary_key_report(table, ["category", "subcategory1", "subcategory2", "label"])
    fk = orphan_count(table, "country", locations, "country")
    return pk.select("distinct_keys", "row_count", fk.select("violations").scalar().alias("country_orphans"))


def build_profile_mart(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The four United States profile tables stacked, with their ``profile`` name.

    Each is stored under its name, and ``profile_checks`` holds the key and country checks of all.
    """
    store = store or run_folder(spark, "profile-mart")
    tables = store_run(spark, "profile-mart", profile_tables(read_table(spark, root, "census_profiles")), store)
    countries = read_table(spark, root, "daily_reports").select(F.col("country_region").alias("country")).distinct()
    checks = [profile_checks(tables[p], countries).select(F.lit(p).alias("profile"), "*") for p in PROFILES]
    store_run(spark, "profile-mart", {"profile_checks": reduce(DataFrame.unionByName, checks)}, store)
    return reduce(DataFrame.unionByName, [tables[p] for p in PROFILES])
