"""Loading relational exports written as CSV files with a header line.

Every field is read as text and then coerced to the target column type, so a value that does not
fit its column fails the load instead of silently becoming NULL. The caller's column list fixes the
columns' order and types; a file whose header differs from it fails the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.operators.changes import coerce_text_rows
from shoal.operators.quality import constraint_report
from shoal.sources.catalog import ensure_namespace

# Options that keep text byte for byte: no trimming, empty fields as NULL, quotes doubled.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
    "mode": "FAILFAST",
}


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files under ``path`` with every column as text. Headers must name ``columns`` in this order."""
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.options(**CSV_TEXT_OPTIONS).option("enforceSchema", "false").schema(ddl).csv(path))


def load_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files under ``path`` and coerce their text to ``schema`` (see ``coerce_text_rows``)."""
    return coerce_text_rows(read_text_csv(spark, path, schema.fieldNames()), schema)


# The foreign keys of the app store: (name, child table, child column, parent table, parent column).
APP_STORE_FOREIGN_KEYS = (
    ("app_category_links.app_id", "app_category_links", "app_id", "apps", "id"),
    ("app_category_links.category_id", "app_category_links", "category_id", "app_categories", "id"),
    ("key_benefits.app_id", "key_benefits", "app_id", "apps", "id"),
    ("plan_features.app_id", "plan_features", "app_id", "apps", "id"),
    ("plan_features.pricing_plan_id", "plan_features", "pricing_plan_id", "pricing_plans", "id"),
    ("app_reviews.app_id", "app_reviews", "app_id", "apps", "id"),
)


def foreign_key_report(tables: Mapping[str, DataFrame],
                       keys: Sequence[tuple[str, str, str, str, str]] = APP_STORE_FOREIGN_KEYS) -> DataFrame:
    """``constraint_name, child_rows, violations`` for each foreign key (NULL keys pass)."""
    return constraint_report([(n, tables[c], cc, tables[p], pc) for n, c, cc, p, pc in keys])


def load_and_validate(spark: SparkSession, folder: str, schemas: Mapping[str, StructType],
                      namespace: str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load ``<folder>/<table>`` CSVs for every table of ``schemas`` and report foreign keys.

    With ``namespace`` the report covers its tables as they will be after the append: stored rows and new ones.
    """
    tables = {name: load_typed_csv(spark, f"{folder}/{name}", schema) for name, schema in schemas.items()}
    after = dict(tables)
    for name in tables if namespace else ():
        if spark.catalog.tableExists(f"{namespace}.{name}"):
            after[name] = spark.table(f"{namespace}.{name}").unionByName(tables[name])
    return tables, foreign_key_report(after)


def append_tables(spark: SparkSession, tables: Mapping[str, DataFrame], report: DataFrame, namespace: str,
                  require_valid: bool = True, report_table: str | None = None) -> DataFrame:
    """Append every table to ``namespace.<table>`` after the foreign-key ``report`` is complete.

    The report is computed (and stored as ``report_table`` when given) before any table is
    written. With ``require_valid`` a violation stops the load before anything is appended.
    Returns the row count per table after loading.
    """
    if report_table is not None:
        ensure_namespace(spark, namespace)
        report.write.mode("overwrite").format("parquet").saveAsTable(f"{namespace}.{report_table}")
        report = spark.table(f"{namespace}.{report_table}")
    bad = report.agg(F.sum("violations")).first()[0]
    if require_valid and bad:
        raise ValueError(f"{bad} foreign key violations; nothing was appended")
    ensure_namespace(spark, namespace)
    counts = None
    for name, df in tables.items():
        df.write.mode("append").format("parquet").saveAsTable(f"{namespace}.{name}")
        part = spark.table(f"{namespace}.{name}").agg(F.lit(name).alias("table_name"),
                                                      F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
