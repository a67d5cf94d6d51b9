"""Keeping the stored case mart up to date as report files arrive.

Which facts and locations the mart keeps depends on ranks within a key, and the best of old and new
rows together are the best of the old best and the new rows. So new files are merged into the stored
tables without reading the old reports again, in any order and grouping, and a file that comes twice
changes nothing. Cases are stored in buckets by month and locations by id; only buckets with new rows
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.plans.case_mart import (
    FACT_COLUMNS,
    build_cases,
    build_locations,
    keep_top_facts,
    keep_top_locations,
    staged_reports,
)
from shoal.session import cut_lineage
from shoal.sources.versions import Merge, merge_tables

LOCATION_BUCKETS = 16


def update_mart(reports: DataFrame, store: str) -> DataFrame:
    """Bring the tables ``cases`` and ``locations`` in ``store`` up to date with new report rows.

    Both change together. Returns the differences between the old and the new cases: ``change``
    ('added' or 'removed'), ``location_key`` and the columns of the cases. An empty store gets the
    mart of these rows alone.
    """
    staged = cut_lineage(staged_reports(reports))
    merged = merge_tables(reports.sparkSession, store, {
        "cases": Merge(build_cases(staged)[0], F.date_format("last_update", "yyyy-MM"), lambda rows: keep_top_facts(rows.distinct())),
        "locations": Merge(build_locations(staged), F.pmod("id", F.lit(LOCATION_BUCKETS)), lambda rows: keep_top_locations(rows.distinct())),
    })
    before, after = merged["cases"]
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    changed = sides.groupBy(*FACT_COLUMNS).agg(F.sum("side").alias("side")).where(F.col("side") != 0)
    # Facts change only where new rows have the same location, so these rows know its key.
    keys = staged.select(F.col("id").alias("key_id"), "location_key").distinct()
    return changed.join(keys, F.col("location_id").eqNullSafe(F.col("key_id")), "left").select(
        F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"), "location_key", *FACT_COLUMNS)
