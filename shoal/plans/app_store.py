"""App store jobs: relational queries and table changes over the app store tables.

Tables: ``apps`` (key ``id``), ``app_categories`` (key ``id``), ``app_category_links``
(``app_id``, ``category_id``), ``key_benefits`` (``app_id``), ``pricing_plans`` (key ``id``,
``app_id``), ``plan_features`` (``pricing_plan_id``, ``app_id``), ``app_reviews`` (``app_id``).
Text compares exactly (case and blanks count); repeated child rows count each time.

Joins are plain equi-joins; Catalyst and AQE choose broadcast or sort-merge from the runtime sizes
and split skewed keys (reviews and links concentrate on a few apps and categories).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.changes import delete_where as delete_rows
from shoal.operators.changes import update_where as update_rows
from shoal.sources.versions import store_run
from shoal.tables import read_table

APP_TABLES = ["apps", "app_categories", "app_category_links", "key_benefits", "pricing_plans", "plan_features",
              "app_reviews"]


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def join_inner(spark: SparkSession, root: str, category_title: str = "Marketing", min_rating: float = 4.0) -> DataFrame:
    """Apps of one category with a minimum rating: links joined to apps and categories."""
    apps, links, cats = load(spark, root, "apps", "app_category_links", "app_categories")
    a = apps.where(F.col("rating") >= min_rating).select(F.col("id").alias("app_id"), F.col("title").alias("app_title"),
                                                         "rating")
    c = cats.where(F.col("title") == category_title).select(F.col("id").alias("category_id"),
                                                            F.col("title").alias("category_title"))
    return links.join(a, "app_id").join(c, "category_id").select("app_id", "app_title", "rating", "category_title")


def join_left(spark: SparkSession, root: str, min_price: float | None = None) -> DataFrame:
    """Each app with its pricing plans, apps without plans kept with NULL plan columns.

    With ``min_price`` the plan side is also filtered (``price > min_price``) after the join, which
    drops padded rows, as a filter on the NULL-supplying side does.
    """
    apps, plans = load(spark, root, "apps", "pricing_plans")
    p = plans.select(F.col("app_id").alias("_app"), F.col("id").alias("plan_id"), F.col("title").alias("plan_title"),
                     "price")
    out = apps.join(p, apps["id"] == p["_app"], "left").select(
        F.col("id").alias("app_id"), F.col("title").alias("app_title"), "plan_id", "plan_title", "price")
    if min_price is not None:
        out = out.where(F.col("price") > min_price)
    return out


def join_right_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every plan with its features (NULL when it has none), then its app's title if the app exists."""
    features, plans, apps = load(spark, root, "plan_features", "pricing_plans", "apps")
    f = features.select(F.col("pricing_plan_id"), "feature")
    p = plans.select(F.col("id").alias("plan_id"), F.col("title").alias("plan_title"), F.col("app_id").alias("_app"))
    a = apps.select(F.col("id").alias("_id"), F.col("title").alias("app_title"))
    chained = f.join(p, f["pricing_plan_id"] == p["plan_id"], "right").join(a, F.col("_app") == F.col("_id"), "left")
    return chained.select("plan_id", "plan_title", "feature", "app_title")


def join_full(spark: SparkSession, root: str) -> DataFrame:
    """Apps matched with reviews, keeping unreviewed apps and reviews of unknown apps.

    Written as a full outer join's two halves: every review left-joined to its app, plus the apps
    that no review names. Reviews concentrate on a few apps; with the reviews streamed on the left
    of both joins, adaptive execution can split a popular app's reviews over several tasks, which
    it cannot do for a full outer join.
    """
    apps, reviews = load(spark, root, "apps", "app_reviews")
    a = apps.select(F.col("id").alias("app_id"), F.col("title").alias("app_title"))
    r = reviews.select(F.col("app_id").alias("review_app_id"), "author", F.col("rating").alias("review_rating"))
    matched = r.join(a, r["review_app_id"] == a["app_id"], "left")
    reviewed = reviews.select(F.col("app_id")).where(F.col("app_id").isNotNull()).distinct()
    unreviewed = a.join(reviewed, "app_id", "left_anti").select(
        "app_id", "app_title", F.lit(None).cast("string").alias("review_app_id"),
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("bigint").alias("review_rating"))
    cols = ["app_id", "app_title", "review_app_id", "author", "review_rating"]
    return matched.select(*cols).unionByName(unreviewed.select(*cols))


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Apps with at least one review, each once."""
    apps, reviews = load(spark, root, "apps", "app_reviews")
    reviewed = reviews.select(F.col("app_id").alias("id")).distinct()
    return apps.join(reviewed, "id", "left_semi").select(
        "id", "title", "developer", "rating", "reviews_count")


def join_anti(spark: SparkSession, root: str, null_aware: bool = True) -> DataFrame:
    """Apps in no category.

    With ``null_aware`` this follows ``NOT IN``: a single NULL link ``app_id`` empties the result.
    Otherwise NULL link keys are ignored (an anti join).
    """
    apps, links = load(spark, root, "apps", "app_category_links")
    keys = links.select(F.col("app_id").alias("id"))
    out = apps.join(keys.where(F.col("id").isNotNull()).distinct(), "id", "left_anti").select("id", "title")
    if null_aware:
        no_null_keys = keys.agg(F.count_if(F.col("id").isNull()) == 0).scalar()
        out = out.where(no_null_keys)
    return out


def store_change(spark: SparkSession, name: str, change: tuple[DataFrame, DataFrame], store: str | None = None) -> DataFrame:
    """Store a changed table as ``name`` together with its count of affected rows (``<name>_changed``)
    and return the table. ``change`` is what the functions of ``shoal.operators.changes`` return."""
    table, counts = change
    return store_run(spark, f"change-{name}", {name: table, f"{name}_changed": counts}, store)[name]


def developer_app_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per developer: apps, distinct titles, and ordered pairs of apps with different titles.

    Pairs are counted from the sizes of the title classes, without forming any. Rows without a
    title are in no pair.
    """
    (apps,) = load(spark, root, "apps")
    titles = apps.groupBy("developer", "title").agg(F.count("*").alias("n"))
    named = F.when(F.col("title").isNotNull() & F.col("developer").isNotNull(), F.col("n"))
    same = F.coalesce(F.sum(named * named), F.lit(0))
    total = F.coalesce(F.sum(named), F.lit(0))
    return titles.groupBy("developer").agg(F.sum("n").alias("apps"), F.count("title").alias("titles"), (total * total - same).alias("pairs"))


def pairs_of_developer(apps: DataFrame, developer: str, blocks: int = 32) -> DataFrame:
    """All ordered pairs of differently titled apps of one developer.

    The result is as large as the square of the developer's apps. One side is dealt into blocks that
    each meet the whole other side, so the pairs are formed by many tasks.
    """
    own = apps.where(F.col("developer") == developer)
    a = own.select("developer", F.col("id").alias("app_id"), "title", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    b = own.select(F.col("id").alias("other_app_id"), F.col("title").alias("other_title"), F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))
    return a.join(b, "block").where(F.col("title") != F.col("other_title")).select("developer", "app_id", "title", "other_app_id", "other_title")


def update_where(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Pricing plans with every priced plan's price halved (exact division), stored as ``pricing_plans``."""
    (plans,) = load(spark, root, "pricing_plans")
    return store_change(spark, "pricing_plans", halve_prices(plans), store)


def halve_prices(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(plans, counts)``: price becomes price / 2 where price > 0; ``counts`` has ``updated``."""
    return update_rows(plans, F.col("price") > 0, {"price": F.col("price") / F.lit(2.0)})


def delete_where(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Reviews without those rated 1 or lower (a NULL rating keeps the row), stored as ``app_reviews``."""
    (reviews,) = load(spark, root, "app_reviews")
    return store_change(spark, "app_reviews", delete_low_reviews(reviews), store)


def delete_low_reviews(reviews: DataFrame, max_rating: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(reviews, counts)`` after removing reviews rated ``max_rating`` or lower."""
    return delete_rows(reviews, F.col("rating") <= max_rating)


def delete_cascade(tables: Mapping[str, DataFrame], app_id: Column | str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove one app and every row of its four child tables (reviews untouched).

    ``tables`` holds ``apps, app_category_links, key_benefits, pricing_plans, plan_features``.
    Returns the new tables and a report ``table_name, rows_removed``.
    """
    target = app_id if isinstance(app_id, Column) else F.lit(app_id)
    keys = {"apps": "id", "app_category_links": "app_id", "key_benefits": "app_id", "pricing_plans": "app_id",
            "plan_features": "app_id"}
    out, parts = {}, []
    for name, key in keys.items():
        hit = F.coalesce(F.col(key) == target, F.lit(False))
        out[name] = tables[name].where(~hit)
        parts.append(tables[name].agg(F.lit(name).alias("table_name"), F.count_if(hit).alias("rows_removed")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return out, report


def insert_related(tables: Mapping[str, DataFrame], new_rows: Mapping[str, DataFrame],
                   categories: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Add one app with its category links, benefits, plans and plan features.

    ``new_rows`` holds typed rows for ``apps, app_category_links, key_benefits, pricing_plans,
    plan_features``. Returns ``(tables, report, problems)``: the new tables, a report
    ``table_name, rows_before, rows_after`` and a one-row ``problems`` count that must be 0 before
    anything is stored (app id unused, every category exists, every feature's plan is a new plan).
    When there is a problem nothing changes: the report shows ``rows_after = rows_before`` and
    ``store_related`` refuses to write.
    """
    apps = tables["apps"]
    new_app = new_rows["apps"]
    used = new_app.join(apps.select("id"), "id", "left_semi").agg(F.count(F.lit(1))).scalar()
    unknown_cat = (new_rows["app_category_links"]
                   .join(categories.select(F.col("id").alias("category_id")), "category_id", "left_anti")
                   .agg(F.count(F.lit(1))).scalar())
    stray = (new_rows["plan_features"]
             .join(new_rows["pricing_plans"].select(F.col("id").alias("pricing_plan_id")), "pricing_plan_id",
                   "left_anti").agg(F.count(F.lit(1))).scalar())
    problems = new_app.agg(F.count(F.lit(1)).alias("_n")).select((used + unknown_cat + stray).alias("problems"))
    valid = problems.select(F.col("problems") == 0).scalar()
    out, parts = {}, []
    for name in ["apps", "app_category_links", "key_benefits", "pricing_plans", "plan_features"]:
        added = new_rows[name].agg(F.count(F.lit(1))).scalar()
        out[name] = tables[name].unionByName(new_rows[name].select(*tables[name].columns))
        counted = tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"))
        after = F.col("rows_before") + F.when(valid, added).otherwise(F.lit(0))
        parts.append(counted.select("table_name", "rows_before", after.alias("rows_after")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return out, report, problems


def store_related(spark: SparkSession, tables: Mapping[str, DataFrame], problems: DataFrame,
                  store: str | None = None) -> dict[str, DataFrame]:
    """Store the five tables of ``insert_related`` as one change if ``problems`` is 0, and return them.

    Readers of ``store`` see all five new tables or none; nothing is written when a problem was found.
    """
    count = problems.first()["problems"]
    if count:
        raise ValueError(f"{count} problems in the new rows; nothing was stored")
    return store_run(spark, "insert-related", tables, store)


# Reference SQL (DuckDB).
DEVELOPER_APP_PAIRS_SQL = """
SELECT developer, count(*) AS apps, count(DISTINCT title) AS titles,
  (SELECT count(*) FROM apps a JOIN apps b ON a.developer = b.developer AND a.title <> b.title WHERE a.developer = apps.developer) AS pairs
FROM apps GROUP BY developer"""

JOIN_INNER_SQL = """SELECT a.id AS app_id, a.title AS app_title, a.rating, c.title AS category_title
FROM app_category_links l JOIN apps a ON l.app_id = a.id JOIN app_categories c ON l.category_id = c.id
WHERE c.title = 'Marketing' AND a.rating >= 4.0"""

JOIN_LEFT_SQL = """SELECT a.id AS app_id, a.title AS app_title, p.id AS plan_id, p.title AS plan_title, p.price
FROM apps a LEFT JOIN pricing_plans p ON p.app_id = a.id"""

JOIN_RIGHT_CHAIN_SQL = """SELECT p.id AS plan_id, p.title AS plan_title, f.feature, a.title AS app_title
FROM plan_features f RIGHT JOIN pricing_plans p ON f.pricing_plan_id = p.id LEFT JOIN apps a ON p.app_id = a.id"""

JOIN_FULL_SQL = """SELECT a.id AS app_id, a.title AS app_title, r.app_id AS review_app_id, r.author,
  r.rating AS review_rating
FROM apps a FULL JOIN app_reviews r ON r.app_id = a.id"""

JOIN_SEMI_SQL = """SELECT id, title, developer, rating, reviews_count FROM apps
WHERE id IN (SELECT app_id FROM app_reviews)"""

JOIN_ANTI_SQL = """SELECT id, title FROM apps WHERE id NOT IN (SELECT app_id FROM app_category_links)"""

UPDATE_WHERE_SQL = """SELECT id, app_id, title, CASE WHEN price > 0 THEN price / 2 ELSE price END AS price
FROM pricing_plans"""

DELETE_WHERE_SQL = """SELECT app_id, author, rating, posted_at, body FROM app_reviews
WHERE NOT coalesce(rating <= 1, false)"""
