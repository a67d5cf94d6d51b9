"""Document parts on made-up rows and on the app store tables."""

from collections import Counter

from pyspark.sql import functions as F

from shoal.plans.app_store import APP_TABLES, load
from shoal.plans.app_release import SCHEMAS
from shoal.plans.document_store import document_parts, publish_document_store


def made_up(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), ddl) for name, ddl in SCHEMAS.items()}


def app(i):
    return (i, "u", f"App {i}", "d", "l", "i", 4.5, 7)


def test_members_are_dealt_into_full_parts(spark):
    tables = made_up(
        spark, apps=[app("a"), app("b"), app("c")], app_categories=[("k1", "Marketing"), ("k2", "Unused")],
        app_category_links=[("a", "k1"), ("a", "k1"), ("b", "k1"), ("x", "k2")],
        app_reviews=[("a", "ann", 5, None, "good")] * 7 + [("b", "bo", None, None, None), ("x", "cy", 1, None, "lost")],
        key_benefits=[("a", "Fast", "very")] * 2, pricing_plans=[("p", "a", "Pro", None), ("q", "x", "Pro", 1.0)],
        plan_features=[("p", "a", "sync"), ("p", "a", "sync"), ("p", "b", "other app")])
    for tables_ in (tables, {name: df.repartition(3) for name, df in tables.items()}):
        rows = document_parts(tables_, part_size=3).collect()
        sizes = {(r["collection"], r["document_id"], r["part"]): sum(len(r[m]) for m in ("pricing_plans", "key_benefits", "reviews", "apps")) for r in rows}
        assert len(rows) == len(sizes)
        assert sizes == {("apps", "a", 1): 3, ("apps", "a", 2): 3, ("apps", "a", 3): 3, ("apps", "a", 4): 1, ("apps", "b", 1): 1,
                         ("apps", "c", 1): 0, ("categories", "k1", 1): 2}
        of_a = [r for r in rows if r["document_id"] == "a"]
        assert len({x["review_id"] for r in of_a for x in r["reviews"]}) == 7
        assert len({x["benefit_id"] for r in of_a for x in r["key_benefits"]}) == 2
        assert [tuple(x) for r in of_a for x in r["pricing_plans"]] == [("p", "Pro", None, ["sync", "sync"])]
        category = next(r for r in rows if r["collection"] == "categories")
        assert (category["title"], category["url"], {x["title"] for x in category["apps"]}) == ("Marketing", None, {"App a", "App b"})


def test_no_rows(spark):
    assert document_parts(made_up(spark)).collect() == []


def test_stored_parts_hold_every_review_once(spark, sf001):
    stored = publish_document_store(spark, sf001)
    apps, reviews = load(spark, sf001, "apps", "app_reviews")
    want = Counter(r["app_id"] for r in reviews.join(apps.select(F.col("id").alias("app_id")), "app_id", "left_semi").collect())
    found = stored.where("collection = 'apps'").select("document_id", F.explode("reviews.review_id").alias("review_id")).collect()
    assert Counter(r["document_id"] for r in found) == want
    assert len({r["review_id"] for r in found}) == len(found)
    full = stored.groupBy("collection", "document_id").agg(F.count("*").alias("parts"), F.max("part").alias("last"))
    assert full.where("parts <> last").isEmpty()
    assert set(APP_TABLES) == set(SCHEMAS)
