"""Writers: JSON-lines dumps, and replacing catalog tables through a staging name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_dump(df: DataFrame, path: str) -> None:
    """Write one JSON object per row as text lines under ``path`` (which must not exist yet)."""
    df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
              .alias("value")).write.mode("errorifexists").text(path)


def _staging(name: str) -> str:
    return f"{name}__staging"


def _old(name: str) -> str:
    return f"{name}__old"


def write_staging(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Write ``df`` completely under the staging name of table ``name``."""
    if spark.catalog.tableExists(_old(name)):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {_old(name)}")
        else:
            spark.sql(f"ALTER TABLE {_old(name)} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {_staging(name)}")
    df.write.mode("errorifexists").format("parquet").saveAsTable(_staging(name))


def swap_in(spark: SparkSession, name: str) -> None:
    """Replace table ``name`` by its completed staging table.

    The old table is renamed, and dropped only when the new one is in place. A job that stops in
    between leaves it as ``<name>__old``; the next ``write_staging`` puts it back.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {_old(name)}")
    spark.sql(f"ALTER TABLE {_staging(name)} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {_old(name)}")


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace several tables: every new table is written completely before any old one is swapped
    out, so a failed write leaves all old tables in place. The swaps themselves are a short series
    of catalog renames; readers between them can see a mix of old and new tables. Where that
    matters, use ``shoal.sources.versions.store_tables``."""
    for name, df in tables.items():
        write_staging(spark, df, name)
    for name in tables:
        swap_in(spark, name)


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Store ``df`` as catalog table ``name``, replacing any old table of that name.

    The rows are written completely under a staging name first; only then is the old table dropped
    and the staging table renamed. Views that refer to ``name`` resolve to the new rows. ``df`` may
    read the table it replaces, because the old files stay until the new ones are complete.
    """
    write_staging(spark, df, name)
    swap_in(spark, name)


def append_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to catalog table ``name`` (created on first use) and return the table."""
    df.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)
