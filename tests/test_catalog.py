import tempfile

from pyspark.sql import functions as F

from shoal.plans import app_catalog
from tests.conftest import as_bag, duckdb_rows, spark_rows


def test_table_inventory(spark, sf0001):
    out = app_catalog.table_inventory(spark, sf0001)
    rows = {(r["table_name"], r["column_name"]): r for r in out.collect()}
    assert rows[("apps", "id")]["ordinal"] == 1 and rows[("apps", "rating")]["data_type"] == "double"
    assert rows[("app_reviews", "posted_at")]["data_type"] == "date"
    want = duckdb_rows("SELECT count(*) FROM app_reviews", sf0001)[0][0]
    assert rows[("app_reviews", "body")]["row_count"] == want
    assert len({t for t, _ in rows}) == 7


def test_clustered_lookup_equals_plain_join(spark, sf001):
    got = app_catalog.clustered_lookup(spark, sf001)
    assert got.count() > 0
    author = got.first()["author"]
    apps, reviews = spark.read.parquet(f"{sf001}/apps.parquet"), spark.read.parquet(f"{sf001}/app_reviews.parquet")
    plain = app_catalog.top_rated_by_author(apps, reviews, F.lit(author), 5.0)
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(plain))
