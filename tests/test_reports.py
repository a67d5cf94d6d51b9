import os

import pytest

from shoal.plans import census, reports
from tests.conftest import assert_same_rows

CASES = [
    (reports.allocate_rate, reports.ALLOCATE_RATE_SQL, False),
    (reports.allocate_rate_chain, reports.ALLOCATE_RATE_CHAIN_SQL, False),
    (reports.allocate_day_total, reports.ALLOCATE_DAY_TOTAL_SQL, False),
    (reports.allocate_scaled_total, reports.ALLOCATE_SCALED_TOTAL_SQL, False),
    (reports.allocate_raw_percent, reports.ALLOCATE_RAW_PERCENT_SQL, False),
    (reports.allocate_regional_rate, reports.ALLOCATE_REGIONAL_RATE_SQL, False),
    (reports.allocate_month_total, reports.ALLOCATE_MONTH_TOTAL_SQL, True),
    (reports.allocate_period_total, reports.ALLOCATE_PERIOD_TOTAL_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql, ordered):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root, ordered=ordered)


def test_census_lines_match_sql(spark, sf001):
    assert_same_rows(census.us_census_lines(spark, sf001), census.CENSUS_LINES_SQL, sf001)


def test_reports_have_rows(spark, sf001):
    assert reports.allocate_rate(spark, sf001).count() > 0
    assert reports.allocate_period_total(spark, sf001).where("value IS NOT NULL").count() > 0


def test_headings_only_name_sections(spark):
    rows = [("p", 1, "FIRST", "", None, ""), ("p", 2, " a ", "1,000", "±5", "50%"), ("p", 3, "SECOND", None, "", ""), ("p", 4, "b", "7", "1", "7")]
    lines = spark.createDataFrame([("United States", *r, None) for r in rows], "geo_name string, profile string, line_no int, label string, "
                                  "estimate string, margin_of_error string, percent string, percent_margin_of_error string")
    found = census.census_lines(lines).select("label", "section", "percent").collect()
    assert [(r[0], r[1], r[2] and float(r[2])) for r in found] == [("a", "FIRST", 50.0), ("b", "SECOND", None)]
