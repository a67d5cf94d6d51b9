import os

from pyspark.sql import functions as F

from shoal.plans import pipeline
from tests.conftest import duckdb_rows


def test_case_pipeline_checks_pass(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    checks = pipeline.run_case_pipeline(spark, root, mart="mart_odd")
    rows = checks.collect()
    assert len(rows) == 7
    failed = [r for r in rows if not r["ok"] and "distinct ids" not in r["check"]]
    assert failed == []
    for name in ("locations", "cases", "crosswalk", "resolved_locations", "repaired_cases", "case_rejects"):
        assert spark.catalog.tableExists(f"mart_odd.{name}")
    want = duckdb_rows("SELECT count(*) FROM daily_reports", root)[0][0]
    assert [r for r in rows if r["check"].startswith("report rows")][0]["expected"] == want


def test_state_code_update_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pipeline.run_case_pipeline(spark, root, mart="mart_sc")
    counts = {r["state"]: r for r in pipeline.run_state_code_update(spark, "mart_sc.locations").collect()}
    assert sum(r["rows_before"] for r in counts.values()) == sum(r["rows_after"] for r in counts.values())
    assert counts.get("Texas") and counts["Texas"]["rows_after"] >= counts["Texas"]["rows_before"]
    assert spark.table("mart_sc.locations").where(F.length("state") == 2).where("country = 'US'").count() <= \
        sum(r["rows_before"] for s, r in counts.items() if s is not None and len(s) == 2)


def test_profile_mart_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = {r["profile"]: r for r in pipeline.run_profile_mart(spark, root, mart="mart_p").collect()}
    assert set(out) == {"demographics", "housing", "economics", "social"}
    for name, r in out.items():
        table = spark.table(f"mart_p.{name}")
        assert r["row_count"] == table.count()
        assert r["distinct_keys"] == table.select("category", "subcategory1", "subcategory2", "label").distinct().count()
        assert r["country_orphans"] is None


def test_repaired_mart_reads_a_stored_mart(spark, sf001):
    from shoal.plans.case_mart import case_mart
    from shoal.plans.locations import repaired_mart, repoint, resolve
    from tests.conftest import as_bag, plan_text, spark_rows
    locations, cases = case_mart(spark, sf001)
    run = resolve(locations)
    repaired = repaired_mart(spark, sf001)
    for a, b in zip((run.resolved, repoint(cases, run.crosswalk)), repaired):
        assert as_bag(spark_rows(a)) == as_bag(spark_rows(b))
        assert "daily_reports" not in plan_text(b)


def test_shared_coordinate_resolution_in_place(spark, data_dir):
    from shoal.plans import locations as loc
    root = os.path.join(data_dir, "sf0.01")
    pipeline.run_case_pipeline(spark, root, mart="mart_shared")
    before = spark.table("mart_shared.locations")
    remaining, xwalk = loc.resolve_candidates(before)
    expected_rows = remaining.count()
    out = pipeline.run_shared_coordinate_resolution(spark, "mart_shared.locations", "mart_shared.shared_crosswalk")
    assert out.count() == expected_rows
    removed = {r[0] for r in spark.table("mart_shared.shared_crosswalk").select("rid_id").collect()}
    assert not removed & {r[0] for r in out.select("id").collect()}
    assert out.where("country = 'US' AND length(state) = 2 AND upper(state) IN ('TX', 'CA', 'WY')").count() == 0


def test_profile_country_checked_against_locations(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pipeline.run_case_pipeline(spark, root, mart="mart_pc")
    out = {r["profile"]: r for r in pipeline.run_profile_mart(spark, root, mart="mart_pc").collect()}
    assert all(r["country_orphans"] == 0 for r in out.values())
    assert all(r["distinct_keys"] == r["row_count"] for r in out.values())


def test_state_code_update_twice_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pipeline.run_case_pipeline(spark, root, mart="mart_twice")
    pipeline.run_state_code_update(spark, "mart_twice.locations")
    second = pipeline.run_state_code_update(spark, "mart_twice.locations").collect()
    assert all(r["rows_before"] == r["rows_after"] for r in second)


def test_shared_coordinate_resolution_twice_removes_nothing_more(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pipeline.run_case_pipeline(spark, root, mart="mart_shared2")
    first = pipeline.run_shared_coordinate_resolution(spark, "mart_shared2.locations", "mart_shared2.xw1").count()
    second = pipeline.run_shared_coordinate_resolution(spark, "mart_shared2.locations", "mart_shared2.xw2").count()
    assert first == second and spark.table("mart_shared2.xw2").count() == 0
