import os

import pytest
from pyspark.sql import functions as F

from shoal.operators import changes
from shoal.plans import app_documents, app_store
from tests.conftest import as_bag, assert_same_rows, spark_rows

CASES = [
    (app_store.join_inner, app_store.JOIN_INNER_SQL),
    (app_store.join_left, app_store.JOIN_LEFT_SQL),
    (app_store.join_right_chain, app_store.JOIN_RIGHT_CHAIN_SQL),
    (app_store.join_full, app_store.JOIN_FULL_SQL),
    (app_store.join_semi, app_store.JOIN_SEMI_SQL),
    (app_store.join_anti, app_store.JOIN_ANTI_SQL),
    (app_store.update_where, app_store.UPDATE_WHERE_SQL),
    (app_store.delete_where, app_store.DELETE_WHERE_SQL),
    (app_documents.collection_group, app_documents.COLLECTION_GROUP_SQL),
    (app_store.developer_app_pairs, app_store.DEVELOPER_APP_PAIRS_SQL),
    (app_documents.collection_top_k, app_documents.COLLECTION_TOP_K_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_app_store_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root)


def test_left_join_with_plan_filter_drops_padded_rows(spark, sf001):
    out = app_store.join_left(spark, sf001, min_price=10.0)
    assert out.where(F.col("plan_id").isNull() | ~(F.col("price") > 10)).count() == 0


def test_not_in_with_null_key_is_empty(spark, sf001, tmp_path):
    apps = spark.read.parquet(f"{sf001}/apps.parquet").limit(2)
    apps.write.parquet(str(tmp_path / "apps.parquet"))
    linked = apps.first()["id"]
    spark.createDataFrame([(linked, "c"), (None, "c")], "app_id string, category_id string").write.parquet(
        str(tmp_path / "app_category_links.parquet"))
    assert app_store.join_anti(spark, str(tmp_path)).count() == 0
    assert app_store.join_anti(spark, str(tmp_path), null_aware=False).count() == 1


def test_delete_keeps_null_test_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "rating bigint")
    kept, counts = app_store.delete_low_reviews(df)
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 3]
    assert counts.collect()[0]["deleted"] == 1


def test_running_mean_update(spark):
    apps = spark.createDataFrame([("x", 4.0, 8), ("y", None, 3), ("z", 2.0, 1)], "id string, rating double, reviews_count bigint")
    reviews = spark.createDataFrame([("x", 3)], "app_id string, rating bigint")
    new = spark.createDataFrame([("x", 5), ("x", 4), ("y", 5)], "app_id string, rating bigint")
    updated, appended = changes.append_and_update_mean(apps, reviews, new, "id", "app_id", "rating", "rating",
                                                       "reviews_count")
    got = {r["id"]: (r["rating"], r["reviews_count"]) for r in updated.collect()}
    assert got["x"][1] == 10 and abs(got["x"][0] - 4.1) < 1e-12
    assert got["y"] == (None, 4) and got["z"] == (2.0, 1)
    assert appended.count() == 4


def test_insert_bad_text_fails_whole_insert(spark):
    table = spark.createDataFrame([("a", 1)], "id string, n bigint")
    good = spark.createDataFrame([("b", "12")], "id string, n string")
    out, counts = changes.insert_rows(table, good)
    assert sorted(spark_rows(out)) == [("a", 1), ("b", 12)] and counts.collect()[0][0] == 1
    bad = spark.createDataFrame([("c", "x1")], "id string, n string")
    with pytest.raises(Exception):
        changes.insert_rows(table, bad)[0].collect()


def test_nested_documents_keep_children(spark, sf001):
    docs = app_documents.nest_app_documents(spark, sf001)
    from tests.conftest import duckdb_rows
    n_apps = duckdb_rows("SELECT count(*) FROM apps", sf001)[0][0]
    assert docs.count() == n_apps
    plans = docs.select(F.explode("pricing_plans").alias("p")).select("p.id", F.size("p.features"))
    want = duckdb_rows("""SELECT p.id, count(f.feature) FROM pricing_plans p
        LEFT JOIN plan_features f ON f.pricing_plan_id = p.id AND f.app_id = p.app_id
        WHERE p.app_id IN (SELECT id FROM apps) GROUP BY p.id, p.app_id""", sf001)
    assert as_bag(spark_rows(plans)) == as_bag(want)


def test_review_ids_unique_and_stable(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = app_documents.assign_document_ids(spark, root)
    assert first.select("review_id").distinct().count() == first.count()
    again = app_documents.assign_document_ids(spark, root)
    assert as_bag(spark_rows(first)) == as_bag(spark_rows(again))
    reviews = spark.read.parquet(f"{root}/app_reviews.parquet")
    relaid = app_documents.with_row_ids(reviews.repartition(5, "author").sortWithinPartitions("body"), "review_id")
    assert as_bag(spark_rows(relaid)) == as_bag(spark_rows(first))


def test_row_ids_number_many_copies(spark):
    # Made-up rows: one row repeated 50 times across partitions, and two distinct rows.
    rows = [("a", 1)] * 50 + [("b", 2), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(7)
    out = app_documents.with_row_ids(df, "rid").collect()
    ids = [r["rid"] for r in out if r["k"] == "a"]
    assert len(set(ids)) == 50
    assert sorted(int(i.rsplit("-", 1)[1]) for i in ids) == list(range(50))
    assert {r["rid"].rsplit("-", 1)[1] for r in out if r["k"] != "a"} == {"0"}


def test_collection_level_counts(spark, sf001):
    out = {r["collection"]: r for r in app_documents.collection_level_counts(spark, sf001).collect()}
    assert out["apps"]["nested"] > 0 and out["reviews"]["top_level"] == 0
    assert out["reviews"]["total"] == out["reviews"]["nested"]


def test_nest_then_flatten_returns_non_orphan_children(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = app_documents.nest_app_documents(spark, root)
    flat_features = (docs.select("id", F.explode("pricing_plans").alias("p"))
                     .select("id", F.col("p.id").alias("plan_id"), F.explode("p.features").alias("feature")))
    flat_benefits = docs.select("id", F.explode("key_benefits").alias("b")).select("id", "b.title", "b.description")
    from tests.conftest import duckdb_rows
    want_features = duckdb_rows("""SELECT p.app_id, p.id, f.feature FROM pricing_plans p
        JOIN plan_features f ON f.pricing_plan_id = p.id AND f.app_id = p.app_id
        WHERE p.app_id IN (SELECT id FROM apps)""", root)
    want_benefits = duckdb_rows("""SELECT app_id, title, description FROM key_benefits
        WHERE app_id IN (SELECT id FROM apps)""", root)
    assert as_bag(spark_rows(flat_features)) == as_bag(want_features)
    assert as_bag(spark_rows(flat_benefits)) == as_bag(want_benefits)
    empty = docs.where(F.size("pricing_plans") == 0).count()
    no_plans = duckdb_rows("SELECT count(*) FROM apps WHERE id NOT IN (SELECT app_id FROM pricing_plans)", root)[0][0]
    assert empty == no_plans


def _related_tables(spark):
    apps = spark.createDataFrame([("a1", "A")], "id string, title string")
    links = spark.createDataFrame([("a1", "c1")], "app_id string, category_id string")
    benefits = spark.createDataFrame([("a1", "fast")], "app_id string, title string")
    plans = spark.createDataFrame([("p1", "a1")], "id string, app_id string")
    features = spark.createDataFrame([("p1", "a1", "x")], "pricing_plan_id string, app_id string, feature string")
    return {"apps": apps, "app_category_links": links, "key_benefits": benefits, "pricing_plans": plans,
            "plan_features": features}


def test_insert_related_all_or_nothing(spark):
    tables = _related_tables(spark)
    cats = spark.createDataFrame([("c1",)], "id string")
    good = {
        "apps": spark.createDataFrame([("a2", "B")], "id string, title string"),
        "app_category_links": spark.createDataFrame([("a2", "c1")], "app_id string, category_id string"),
        "key_benefits": spark.createDataFrame([("a2", "cheap")], "app_id string, title string"),
        "pricing_plans": spark.createDataFrame([("p2", "a2")], "id string, app_id string"),
        "plan_features": spark.createDataFrame([("p2", "a2", "y")], "pricing_plan_id string, app_id string, feature string"),
    }
    out, report, problems = app_store.insert_related(tables, good, cats)
    assert problems.first()["problems"] == 0
    assert {r[0]: (r[1], r[2]) for r in report.collect()}["apps"] == (1, 2)
    stored = app_store.store_related(spark, out, problems)
    assert stored["apps"].count() == 2 and stored["plan_features"].count() == 2
    bad = dict(good, app_category_links=spark.createDataFrame([("a2", "nope")], "app_id string, category_id string"))
    _, report, problems = app_store.insert_related(tables, bad, cats)
    assert problems.first()["problems"] == 1
    assert all(r["rows_after"] == r["rows_before"] for r in report.collect())
    with pytest.raises(ValueError):
        app_store.store_related(spark, out, problems)


def test_changes_stored_in_place_of_their_inputs(spark):
    from shoal.sources.sinks import replace_table, replace_tables
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    for name, df in _related_tables(spark).items():
        replace_table(spark, df, f"shop.{name}")
    names = list(_related_tables(spark))
    current = {n: spark.table(f"shop.{n}") for n in names}
    out, removed = app_store.delete_cascade(current, "a1")
    assert {r[0]: r[1] for r in removed.collect()} == {n: 1 for n in names}
    replace_tables(spark, {f"shop.{n}": df for n, df in out.items()})
    assert all(spark.table(f"shop.{n}").count() == 0 for n in names)

    apps = spark.createDataFrame([("x", 4.0, 8)], "id string, rating double, reviews_count bigint")
    reviews = spark.createDataFrame([("x", 3)], "app_id string, rating bigint")
    replace_table(spark, apps, "shop.apps_r")
    replace_table(spark, reviews, "shop.reviews_r")
    new = spark.createDataFrame([("x", 5), ("x", 4)], "app_id string, rating bigint")
    updated, appended = changes.append_and_update_mean(spark.table("shop.apps_r"), spark.table("shop.reviews_r"), new,
                                                       "id", "app_id", "rating", "rating", "reviews_count")
    replace_tables(spark, {"shop.apps_r": updated, "shop.reviews_r": appended})
    row = spark.table("shop.apps_r").first()
    assert abs(row["rating"] - 4.1) < 1e-12 and row["reviews_count"] == 10
    assert spark.table("shop.reviews_r").count() == 3


def test_store_app_documents(spark, data_dir):
    import tempfile
    from tests.conftest import duckdb_rows
    root = os.path.join(data_dir, "odd")
    folder = os.path.join(tempfile.mkdtemp(prefix="shoal-docs-"), "out")
    counts = app_documents.store_app_documents(spark, root, folder).first()
    want_benefits = duckdb_rows("SELECT count(*) FROM key_benefits WHERE app_id IN (SELECT id FROM apps)", root)[0][0]
    want_reviews = duckdb_rows("SELECT count(*) FROM app_reviews WHERE app_id IN (SELECT id FROM apps)", root)[0][0]
    assert counts["benefits"] == want_benefits and counts["reviews"] == want_reviews
    benefit_ids = spark.read.json(f"{folder}/apps").select(F.explode("key_benefits.benefit_id")).distinct().count()
    assert benefit_ids == want_benefits


def test_pairs_of_one_developer(spark):
    rows = [("1", "d", "A"), ("2", "d", "A"), ("3", "d", "B"), ("4", "e", "C"), ("5", "d", None), ("6", None, "B")]
    apps = spark.createDataFrame(rows, "id string, developer string, title string")
    found = [(r["app_id"], r["other_app_id"]) for r in app_store.pairs_of_developer(apps, "d", blocks=3).collect()]
    assert sorted(found) == [("1", "3"), ("2", "3"), ("3", "1"), ("3", "2")]
