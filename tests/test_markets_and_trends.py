"""Market, trend, census rule and product table jobs: against SQL, and on small made-up rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoal.plans import app_release, case_trends, census_rules, markets, product_tables
from shoal.sources.versions import read_tables, store_tables
from shoal.streaming import case_status
from tests.conftest import assert_same_rows

JOBS = [
    (markets.category_market_report, markets.CATEGORY_MARKET_REPORT_SQL),
    (markets.neighborhood_market_report, markets.NEIGHBORHOOD_MARKET_REPORT_SQL),
    (case_trends.daily_new_cases, case_trends.DAILY_NEW_CASES_SQL),
    (case_trends.state_case_profile, case_trends.STATE_CASE_PROFILE_SQL),
    (census_rules.derive_profile_rules, census_rules.PROFILE_RULES_SQL),
    (case_status.track_case_status, case_status.CASE_STATUS_SQL),
]

REPORT_DDL = ("source_file string, country_region string, province_state string, admin2 string, latitude double, "
              "longitude double, lat double, long_ double, confirmed bigint, deaths bigint, recovered bigint, active bigint")


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="shoal-test-"), name)


def _report(day, confirmed, state="North", lat=1.0, deaths=0):
    return (f"{day}.csv", " Aland ", state, None, lat, 2.0, None, None, confirmed, deaths, None, None)


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_returns_the_rows_of_its_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_new_cases_keep_corrections_and_skip_missing_days(spark):
    root = _new("tables")
    rows = [_report("01-01-2021", 10), _report("01-01-2021", 10), _report("01-03-2021", None),
            _report("01-09-2021", 7), _report("no date", 99)]
    spark.createDataFrame(rows, REPORT_DDL).write.parquet(f"{root}/daily_reports.parquet")
    got = {r.report_date.day: (r.new_confirmed, round(r.confirmed_7_day_mean * 7))
           for r in case_trends.daily_new_cases(spark, root).collect()}
    assert got == {1: (10, 10), 3: (0, 10), 9: (-3, -3)}


def test_status_is_the_same_in_any_order_of_arrival_and_goes_on_after_a_stop(spark):
    days = [[_report("01-05-2021", 5), _report("01-05-2021", 6, state="South")], [_report("01-02-2021", 9)],
            [_report("01-07-2021", 1, lat=None), _report("01-06-2021", 2, lat=None)]]
    results = []
    for order in ([0, 1, 2], [2, 1, 0]):
        root, store = _new("tables"), _new("status")
        for n in order:
            spark.createDataFrame(days[n], REPORT_DDL).write.mode("append").parquet(f"{root}/daily_reports.parquet")
            status = case_status.track_case_status(spark, root, store)
        results.append(sorted((str(r.latitude), r.state, r.report_date, r.confirmed) for r in status.collect()))
    assert results[0] == results[1] == [("1.0", "South", dt.date(2021, 1, 5), 6), ("None", "North", dt.date(2021, 1, 7), 1)]


def test_every_census_rule_selects_its_line_and_broken_rules_are_reported(spark, sf001):
    lines = census_rules.measured_lines(spark.read.parquet(f"{sf001}/census_profiles.parquet"))
    rules = census_rules.derive_rules(lines)
    assert census_rules.misfit_rules(lines, rules).where("tests > 0").count() == 0
    loose = rules.where("tests > 1").limit(5).withColumns({m: F.lit(None).cast("decimal(38,9)") for m in census_rules.MEASURES})
    assert census_rules.misfit_rules(lines, loose).where("lines > 1").count() == 5


def test_numbers_keep_the_spelling_of_their_own_field(spark):
    docs = [("nested", '{"n":{"code":1.50},"code":1.5,"m":[{"code":1.500}]}'), ("text", r'{"a":"} \" \"code\":1.50","code":15e-1}'),
            ("value", '{"b":"code","product_name": -0.10 ,"code":[1.50]}'), ("long", '{"code":12345678901234567890.0}')]
    rows = product_tables.product_tables(spark.createDataFrame(docs, "doc_id string, doc string"))["products"].collect()
    assert {r["doc_id"]: (r["code"], r["product_name"]) for r in rows} == {
        "nested": ("1.5", None), "text": ("15e-1", None), "value": (None, "-0.10"), "long": ("12345678901234567890.0", None)}


def test_product_tables_from_fields_of_any_type(spark):
    # Product documents made up for this test.
    docs = [("a", '{"code": 1.50, "brands": "X, Y,,X", "last_modified_t": "60", "nutriments": {"energy_100g": "9"}}'),
            ("b", '{"code": ["1"], "brands": ["Y,Z", 3, null], "last_modified_t": 0, "nutriments": {"energy_100g": 9}}'),
            ("c", '{"brands": null, "last_modified_t": "soon", "nutriments": 4}'), ("d", "[1]"), ("e", "{broken"), ("f", None)]
    tables = product_tables.product_tables(spark.createDataFrame(docs, "doc_id string, doc string"))
    got = {r.doc_id: (r.code, sorted(r.brands), r.modified_at, r.energy_100g) for r in tables["products"].collect()}
    assert got == {"a": ("1.50", ["X", "Y"], dt.datetime(1970, 1, 1, 0, 1), None),
                   "b": (None, ["Y", "Z"], dt.datetime(1970, 1, 1), 9.0), "c": (None, [], None, None)}
    assert {tuple(r) for r in tables["product_brands"].collect()} == {("a", "X"), ("a", "Y"), ("b", "Y"), ("b", "Z")}
    assert {r.doc_id for r in tables["product_rejects"].collect()} == {"d", "e", "f"}


def test_release_appends_once_and_rejects_broken_references(spark):
    def tables(**rows):
        return {name: spark.createDataFrame(rows.get(name, []), ddl) for name, ddl in app_release.SCHEMAS.items()}

    def app(key):
        return (key, None, None, None, None, None, None, None)

    store = _new("release")
    store_tables(spark, store, tables(apps=[app("old")]))
    batch = tables(apps=[app("new")], key_benefits=[("old", "t", None), ("new", "t", None), ("gone", "t", None), (None, "t", None)])
    for _ in range(2):
        counts = {r.table_name: tuple(r)[1:] for r in app_release.release_batch(spark, store, "may", batch).collect()}
        assert counts["apps"] == (1, 1, 0, 2) and counts["key_benefits"] == (0, 3, 1, 3)
        stored = read_tables(spark, store)
        assert stored["apps"].count() == 2 and stored["key_benefits"].count() == 3
        assert [r.broken for r in stored["rejected_rows"].collect()] == [["key_benefits.app_id"]]
