"""Releasing batches of new rows into stored app store tables.

The store holds all seven tables. A release checks the batch's references against stored and new
rows, appends what holds and publishes all tables, the rejected rows and the release's row counts as
one change: readers see the old release or the new one, and a job that stops leaves the old one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import cut_lineage
from shoal.sources.csv_tables import APP_STORE_FOREIGN_KEYS
from shoal.sources.versions import read_tables, store_tables

SCHEMAS = {
    "apps": "id string, url string, title string, developer string, developer_link string, icon string, "
            "rating double, reviews_count bigint",
    "app_categories": "id string, title string",
    "app_category_links": "app_id string, category_id string",
    "key_benefits": "app_id string, title string, description string",
    "pricing_plans": "id string, app_id string, title string, price double",
    "plan_features": "pricing_plan_id string, app_id string, feature string",
    "app_reviews": "app_id string, author string, rating bigint, posted_at date, body string",
}
COUNTS = ["table_name", "rows_before", "rows_added", "rows_rejected", "rows_after"]


def broken_references(name: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``broken``, the names of the references that match no parent row.

    NULL refers to nothing and breaks nothing.
    """
    columns, flags = rows.columns, []
    for n, (key, child, column, parent, parent_column) in enumerate(APP_STORE_FOREIGN_KEYS):
        if child == name:
            ids = parents[parent].select(F.col(parent_column).alias(f"_parent{n}")).distinct()
            rows = rows.join(ids, F.col(column) == F.col(f"_parent{n}"), "left")
            flags.append(F.when(F.col(column).isNotNull() & F.col(f"_parent{n}").isNull(), F.lit(key)))
    return rows.select(*columns, F.array_compact(F.array(*flags)).cast("array<string>").alias("broken"))


def release_batch(spark: SparkSession, store: str, batch_name: str, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Append ``batch`` to the tables in ``store`` and return the row counts of each table.

    Columns take the names and types of ``SCHEMAS``; a value that does not fit fails the release.
    Rows with a broken reference go to the store's ``rejected_rows``. Releasing a ``batch_name`` again
    changes nothing and returns the counts of its first release. Run one release at a time.
    """
    stored = read_tables(spark, store)
    if "releases" in stored:
        earlier = stored["releases"].where(F.col("batch_name") == batch_name).select(*COUNTS)
        if not earlier.isEmpty():
            return earlier
    typed = {name: batch[name].to(spark.createDataFrame([], ddl).schema) for name, ddl in SCHEMAS.items()}
    parents = {name: stored[name].unionByName(typed[name]) if name in stored else typed[name] for name in SCHEMAS}
    checked = {name: cut_lineage(broken_references(name, rows, parents)) for name, rows in typed.items()}

    added, rejected, counts = {}, [], []
    for name, rows in checked.items():
        holds = F.size("broken") == 0
        added[name] = rows.where(holds).drop("broken")
        rejected.append(rows.where(~holds).select(
            F.lit(batch_name).alias("batch_name"), F.lit(name).alias("table_name"), "broken",
            F.to_json(F.struct(*added[name].columns)).alias("row")))
        before = stored[name].agg(F.count(F.lit(1))).scalar() if name in stored else F.lit(0).cast("bigint")
        counts.append(rows.agg(F.count_if(holds).alias("rows_added"), F.count_if(~holds).alias("rows_rejected")).select(
            F.lit(batch_name).alias("batch_name"), F.lit(name).alias("table_name"), before.alias("rows_before"),
            "rows_added", "rows_rejected"))
    report = reduce(DataFrame.unionByName, counts).withColumn("rows_after", F.col("rows_before") + F.col("rows_added"))
    tables = added | {"rejected_rows": reduce(DataFrame.unionByName, rejected), "releases": report}
    return store_tables(spark, store, tables, append=True)["releases"].where(
        F.col("batch_name") == batch_name).select(*COUNTS)
