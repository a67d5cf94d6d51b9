from decimal import Decimal

from pyspark.sql import functions as F

from shoal.functions.text import number_text_to_decimal
from shoal.operators.rules import Rule, apply_rules
from shoal.plans import profile_mart
from tests.conftest import duckdb_rows


def test_number_cleaning(spark):
    df = spark.createDataFrame([("±5,817",), ("49.2%",), ("(X)",), ("-3.5",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(number_text_to_decimal(F.col("s"))).collect()]
    assert got == [Decimal("5817"), Decimal("49.2"), None, Decimal("3.5"), None, None]


def test_rules_later_win_and_read_earlier_output(spark):
    df = spark.createDataFrame([("a", None), ("b", None), ("c", None)], "label string, category string")
    df = df.withColumn("sub", F.lit(None).cast("string"))
    rules = [
        Rule(target="category", value="one", labels=("a", "b")),
        Rule(target="category", value="two", labels=("c",)),
        Rule(target="category", value="three", labels=("b",)),
        Rule(target="sub", value="from three", column="category", equals="three"),
        Rule(labels=("c",), delete=True),
    ]
    got = sorted(tuple(r) for r in apply_rules(df, rules).collect())
    assert got == [("a", "one", None), ("b", "three", "from three")]


def test_heading_only_margin_percent_row_dropped(spark):
    census = spark.createDataFrame(
        [("United States", "housing", 1, "X", None, None, None, "±1"), ("United States", "housing", 2, " Y ", "5", "", "5", "")],
        "geo_name string, profile string, line_no int, label string, estimate string, margin_of_error string, "
        "percent string, percent_margin_of_error string")
    out = profile_mart.classify_profile(census, "housing", [], []).collect()
    assert len(out) == 1 and out[0]["label"] == "Y" and out[0]["percent"] is None


def test_mart_rows_match_cleaning(spark, sf001):
    out = profile_mart.build_profile_mart(spark, sf001)
    per = {r[0]: r[1] for r in out.groupBy("profile").count().collect()}
    want = dict(duckdb_rows("""SELECT profile, count(*) FROM (SELECT DISTINCT profile,
        regexp_replace(label, '^\\s+|\\s+$', '', 'g') l,
        nullif(regexp_replace(estimate, '[^0-9.]', '', 'g'), '') e,
        nullif(regexp_replace(margin_of_error, '[^0-9.]', '', 'g'), '') m,
        nullif(regexp_replace(percent, '[^0-9.]', '', 'g'), '') p,
        nullif(regexp_replace(percent_margin_of_error, '[^0-9.]', '', 'g'), '') q
        FROM census_profiles WHERE geo_name = 'United States') WHERE NOT (e IS NULL AND m IS NULL AND p IS NULL)
        AND NOT (profile = 'demographics' AND l = 'Total housing units')
        AND NOT (profile = 'housing' AND l = 'Not computed') GROUP BY profile""", sf001))
    assert per == want
    assert out.where(F.col("category").isNull()).count() == 0


def test_parent_from_indentation(spark):
    census = spark.createDataFrame(
        [("US", "d", 1, "Total population"), ("US", "d", 2, "  Male"), ("US", "d", 3, "  18 years and over"),
         ("US", "d", 4, "    Male"), ("US", "d", 5, "\tTabbed"), ("US", "d", 6, "Next")],
        "geo_name string, profile string, line_no int, label string")
    got = [r["parent"] for r in profile_mart.with_parent(census).orderBy("line_no").collect()]
    assert got == [None, "Total population", "Total population", "18 years and over", "Total population", None]


def test_parent_of_deeply_indented_lines(spark):
    census = spark.createDataFrame(
        [("US", "d", 1, "Top"), ("US", "d", 2, " " * 26 + "Deep"), ("US", "d", 3, " " * 30 + "Deeper")],
        "geo_name string, profile string, line_no int, label string")
    got = [r["parent"] for r in profile_mart.with_parent(census).orderBy("line_no").collect()]
    assert got == [None, "Top", "Deep"]


def test_equal_lines_under_different_parents_collapse(spark):
    # Made-up lines: the same label and measures under two headings.
    rows = [("US", "social", n, label, estimate, None, None, None)
            for n, label, estimate in [(1, "A", "1"), (2, "  Same", "5"), (3, "B", "2"), (4, "  Same", "5")]]
    lines = spark.createDataFrame(rows, "geo_name string, profile string, line_no int, label string, estimate string, "
                                        "margin_of_error string, percent string, percent_margin_of_error string")
    got = sorted(r["label"] for r in profile_mart.classify_profile(lines, "social", (), ()).collect())
    assert got == ["A", "B", "Same"]


def test_default_rules_give_unique_keys(spark, sf001):
    out = profile_mart.build_profile_mart(spark, sf001)
    for profile in profile_mart.PROFILES:
        part = out.where(F.col("profile") == profile)
        keys = part.select("category", "subcategory1", "subcategory2", "label").distinct().count()
        assert keys == part.count(), profile
