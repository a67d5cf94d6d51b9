"""Edge cases of the cleaning, resolution and check operators on small made-up rows."""

from pyspark.sql import functions as F

from shoal.functions.keys import location_key, stable_id
from shoal.functions.text import edge_trim, split_city_state
from shoal.operators.quality import constraint_report, orphan_count, primary_key_report
from shoal.operators.resolution import GROUP_KEY, pick_survivors, with_group_key
from shoal.plans.case_mart import keep_top_facts
from shoal.plans.locations import repoint

LOC = ("id bigint, fips bigint, admin2 string, city string, state string, country string, latitude double, "
       "longitude double, combined_key string")


def test_location_key_cases(spark):
    df = spark.createDataFrame([
        (48453, "Travis", "Texas", "US"), (1, None, "Ontario", "Canada"), (None, None, None, "France"),
        (None, None, "X", None), (None, "Harris", "Texas", "US"), (48001, None, "Texas", "US"),
    ], "fips bigint, admin2 string, state string, country string")
    key = location_key(F.col("fips"), F.col("admin2"), F.col("state"), F.col("country"))
    got = [r[0] for r in df.select(key).collect()]
    assert got == ["48453TravisTexasUS", "OntarioCanada", "France", None, "HarrisTexasUS", "48001TexasUS"]
    ids = [r[0] for r in df.select(stable_id(key)).collect()]
    assert ids[3] is None and all(i is not None and i > 0 for i in ids[:3])


def test_split_city_state(spark):
    df = spark.createDataFrame([("Austin, TX",), ("Texas",), (None,), ("a,b,c",)], "s string")
    city, state = split_city_state(F.col("s"))
    assert [tuple(r) for r in df.select(city, state).collect()] == [
        ("Austin", " TX"), (None, "Texas"), (None, None), ("a", "b")]


def test_edge_trim_handles_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\t Texas ",), (" ",), (None,)], "s string")
    assert [r[0] for r in df.select(edge_trim(F.col("s"))).collect()] == ["Texas", "", None]


def _survivor_ids(spark, rows):
    df = spark.createDataFrame(rows, LOC)
    return sorted(r["id"] for r in pick_survivors(with_group_key(df), GROUP_KEY).collect())


def test_coordinate_groups(spark):
    rows = [
        (1, None, None, None, "A", "US", 0.0, 0.0, None), (2, None, None, None, "B", "US", 0.0, 0.0, None),
        (3, None, None, None, "A", "US", None, 5.0, None), (4, None, None, None, "B", "US", None, 5.0, None),
        (5, None, None, None, "A", "US", 0.0, 5.0, None), (6, None, None, None, "Bb", "US", -0.0, 5.0, None),
    ]
    assert _survivor_ids(spark, rows) == [1, 2, 3, 4, 6]


def test_survivor_tiers(spark):
    at = (1.0, 2.0)
    rows = [
        (1, None, None, None, "TX", "US", *at, "K"), (2, 48001, None, None, "TX", "US", *at, "K"),
        (3, 48453, None, None, "TX", "US", *at, "K"),
    ]
    assert _survivor_ids(spark, rows) == [3]
    rows = [(1, 48453, None, None, "TX", "US", *at, None), (2, None, None, None, "TX", "US", *at, "K")]
    assert _survivor_ids(spark, rows) == [2]
    rows = [(1, None, None, None, "TX", "US", *at, None), (2, None, None, None, "Texas", "US", *at, None)]
    assert _survivor_ids(spark, rows) == [2]
    rows = [(11, None, None, None, None, "Mainland China", *at, None), (12, None, None, None, None, "China", *at, None)]
    assert _survivor_ids(spark, rows) == [11]
    rows = [(1, None, None, None, "  ", "US", *at, "   "), (2, None, None, None, "Texas", "US", *at, None)]
    assert _survivor_ids(spark, rows) == [2]


def test_repoint_collisions(spark):
    facts = spark.createDataFrame([
        (10, "2020-03-08 17:33:03", 5, 1, 0, 4), (20, "2020-03-08 17:33:03", 5, 1, 0, 4),
        (30, "2020-03-09 10:00:00", 5, 1, 0, 4), (40, "2020-03-09 10:00:00", 5, 1, 0, 3),
        (50, "2020-03-10 10:00:00", 7, 1, 0, 4), (50, "2020-03-10 10:00:00", 6, 1, 0, 4),
    ], "location_id bigint, t string, confirmed bigint, deaths bigint, recovered bigint, active bigint")
    facts = facts.select("location_id", F.col("t").cast("timestamp_ntz").alias("last_update"), "confirmed", "deaths",
                         "recovered", "active", F.lit(None).cast("double").alias("incident_rate"),
                         F.lit(None).cast("double").alias("case_fatality_ratio"))
    xwalk = spark.createDataFrame([(10, 20), (30, 40)], "kept_id bigint, rid_id bigint")
    out = repoint(facts, xwalk)
    per = {}
    for r in out.collect():
        per.setdefault(r["location_id"], []).append(r["active"])
    assert sorted(per[10]) == [4] and sorted(per[30]) == [3, 4] and per[50] == [4]
    pk = primary_key_report(out, ["location_id", "last_update"]).first()
    assert (pk["distinct_keys"], pk["row_count"]) == (3, 4)
    assert keep_top_facts(facts).count() == 5


def test_key_and_foreign_key_checks_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", None)], "k1 string, k2 string")
    r = primary_key_report(df, ["k1", "k2"]).first()
    assert (r["distinct_keys"], r["row_count"]) == (2, 3)
    child = spark.createDataFrame([("x",), (None,), ("zz",)], "pid string")
    parent = spark.createDataFrame([("x",)], "id string")
    assert orphan_count(child, "pid", parent, "id").first()["violations"] == 2
    report = constraint_report([("child.pid", child, "pid", parent, "id")]).first()
    assert (report["child_rows"], report["violations"]) == (3, 1)


def test_row_balance(spark):
    from shoal.operators.quality import row_balance
    before = spark.range(5)
    r = row_balance(before, before.where("id > 1")).first()
    assert (r["rows_before"], r["rows_after"]) == (5, 3)


def test_review_documents_drop_unknown_apps(spark):
    from shoal.plans.app_documents import review_documents
    apps = spark.createDataFrame([("a",)], "id string")
    # Made-up reviews: two identical rows for a known app, one for an unknown app.
    reviews = spark.createDataFrame([("a", "x", 5, None, "b"), ("a", "x", 5, None, "b"), ("zz", "y", 1, None, "c")],
                                    "app_id string, author string, rating bigint, posted_at date, body string")
    out = review_documents(apps, reviews).collect()
    assert len(out) == 2 and len({r["review_id"] for r in out}) == 2


def test_patches_apply_exact_matches_only(spark):
    from shoal.operators.resolution import apply_patches
    from shoal.plans.locations import STATE_PATCHES
    df = spark.createDataFrame([("D.C.", "k1"), ("TX (From Diamond Princess)", "k2"), (" D.C.", "k3"), (None, "k4")],
                               "state string, combined_key string")
    got = [tuple(r) for r in apply_patches(df, STATE_PATCHES).collect()]
    assert got == [("District of Columbia", "k1"), ("Texas", "Diamond Princess, Lackland, Texas, US"),
                   (" D.C.", "k3"), (None, "k4")]
    assert [tuple(r) for r in apply_patches(df, ()).collect()] == [tuple(r) for r in df.collect()]
