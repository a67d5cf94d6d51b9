import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoal.sources.csv_files import load_declared
from shoal.sources.csv_tables import append_tables, load_and_validate
from shoal.sources.periods import period_of
from shoal.sources.report_files import load_report_files


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_declared_load_keeps_every_line(spark):
    folder = tempfile.mkdtemp(prefix="shoal-csv-")
    schema = StructType([StructField("place", StringType()), StructField("n", LongType())])
    _write(f"{folder}/a.csv", "x,y", "Peru,1", "Chile,many", "Peru,2,3", "Cuba,")
    rows, quarantine = load_declared(spark, folder, schema)
    assert sorted(tuple(r) for r in rows.collect()) == [("Cuba", None), ("Peru", 1)]
    assert sorted(r["line"] for r in quarantine.collect()) == ["Chile,many", "Peru,2,3"]


def test_report_lines_with_extra_values_are_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="shoal-csv-")
    _write(f"{folder}/01-22-2020.csv", "country_region,confirmed", "Peru,1", "Peru,2,3", "Chile")
    _write(f"{folder}/03-22-2020.csv", "fips,country_region,confirmed", "7,Cuba,4", "7,Cuba,4,5")
    rows, _, quarantine = load_report_files(spark, folder)
    assert sorted((r["country_region"], r["confirmed"], r["fips"]) for r in rows.collect()) == [
        ("Chile", None, None), ("Cuba", 4, 7), ("Peru", 1, None)]
    assert sorted(r["line"] for r in quarantine.collect()) == ["7,Cuba,4,5", "Peru,2,3"]


def test_each_line_is_parsed_once(spark):
    folder = tempfile.mkdtemp(prefix="shoal-csv-")
    _write(f"{folder}/01-22-2020.csv", "country_region,province_state,confirmed", "Peru,Lima,1")
    _write(f"{folder}/03-22-2020.csv", "fips,country_region,confirmed", "7,Cuba,4")
    rows, _, quarantine = load_report_files(spark, folder)
    early = rows.where(period_of(F.col("source_file")) == "winter2020")
    assert [tuple(r) for r in early.select("country_region", "province_state", "confirmed").collect()] == [("Peru", "Lima", 1)]
    for df in (early, quarantine):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_csv") == 1 and "regexp_extract" not in plan


def test_second_load_may_refer_to_stored_parents(spark):
    ids = StructType([StructField("id", StringType())])
    pair = StructType([StructField("app_id", StringType()), StructField("category_id", StringType())])
    plans = StructType([StructField("app_id", StringType()), StructField("pricing_plan_id", StringType())])
    child = StructType([StructField("app_id", StringType())])
    schemas = {"apps": ids, "app_categories": ids, "pricing_plans": ids, "app_category_links": pair,
               "key_benefits": child, "plan_features": plans, "app_reviews": child}

    def load(*reviews, apps=()):
        folder = tempfile.mkdtemp(prefix="shoal-csv-")
        for name, schema in schemas.items():
            lines = {"apps": apps, "app_reviews": reviews}.get(name, ())
            _write(f"{folder}/{name}/part.csv", ",".join(schema.fieldNames()), *lines)
        tables, report = load_and_validate(spark, folder, schemas, "app_batches")
        found = {r["constraint_name"]: (r["child_rows"], r["violations"]) for r in report.collect()}["app_reviews.app_id"]
        append_tables(spark, tables, report, "app_batches", require_valid=False)
        return found

    assert load("a1", apps=["a1"]) == (1, 0)
    assert load("a1", "a1") == (3, 0)  # the app was stored by the first load
    assert load("a9") == (4, 1)
