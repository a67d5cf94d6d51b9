"""End-to-end batch runs that store their outputs, and a command line to start them.

``run_case_pipeline`` builds and stores the case mart, resolves locations (JSON-lines dumps of
survivors and standardized rows under a run folder, crosswalk table, resolved table), repoints and
stores the facts, and returns one row per check. Each step reads the tables the previous step
stored, so lineage is cut at every table and a lost executor only repeats the current step.

``run_state_code_update``, ``run_shared_coordinate_resolution`` and ``run_profile_mart`` do the
same for the state-code upsert, the shared-coordinate resolution and the census profile tables.

Command line::

    python -m shoal.plans.pipeline case-mart --root /data/exports --mart datamart
    python -m shoal.plans.pipeline profiles --root /data/exports --mart datamart
    python -m shoal.plans.pipeline state-codes --table datamart.locations
    python -m shoal.plans.pipeline shared-coordinates --table datamart.locations --crosswalk datamart.junction
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.quality import orphan_count, primary_key_report
from shoal.plans.case_mart import build_cases, build_locations, parse_facts, staged_reports
from shoal.plans.locations import STATE_PATCHES, fact_checks, repoint, resolve, resolve_candidates, standardize_codes
from shoal.plans.profile_mart import PROFILES, profile_checks, profile_tables
from shoal.session import prepare, run_folder
from shoal.sources.catalog import ensure_namespace
from shoal.sources.sinks import replace_table, text_dump
from shoal.tables import read_table


def _check(name: str, frame: DataFrame, expected, actual) -> DataFrame:
    """One check row from a one-row ``frame``: ``check, expected, actual``."""
    return frame.select(F.lit(name).alias("check"), expected.cast("bigint").alias("expected"),
                        actual.cast("bigint").alias("actual"))


def run_case_pipeline(spark: SparkSession, root: str, mart: str = "datamart",
                      patches: Sequence[tuple[str, str, str | None]] = STATE_PATCHES) -> DataFrame:
    """Build, resolve and repair the case mart under namespace ``mart``; returns
    ``check, expected, actual, ok`` rows."""
    prepare(spark)
    ensure_namespace(spark, mart)
    staged = staged_reports(read_table(spark, root, "daily_reports"))
    cases, rejects = build_cases(staged)
    replace_table(spark, build_locations(staged), f"{mart}.locations")
    replace_table(spark, cases, f"{mart}.cases")
    replace_table(spark, rejects, f"{mart}.case_rejects")
    locations, cases = spark.table(f"{mart}.locations"), spark.table(f"{mart}.cases")

    run = resolve(locations, patches)
    run.publish(spark, f"{mart}.resolved_locations", f"{mart}.crosswalk", run_folder(spark, "resolution"))
    resolved, xwalk = spark.table(f"{mart}.resolved_locations"), spark.table(f"{mart}.crosswalk")
    replace_table(spark, repoint(cases, xwalk), f"{mart}.repaired_cases")
    repaired = spark.table(f"{mart}.repaired_cases")

    total = F.count(F.lit(1))
    loc_pk = primary_key_report(locations, ["id"])
    res_pk = primary_key_report(resolved, ["id"])
    accepted = parse_facts(staged).where(F.col("last_update").isNotNull())
    one = locations.agg(total.alias("_rows"))
    checks = [
        _check("locations: distinct ids = rows", loc_pk, F.col("row_count"), F.col("distinct_keys")),
        _check("resolved: distinct ids = rows", res_pk, F.col("row_count"), F.col("distinct_keys")),
        _check("resolved rows = located pairs + unlocated rows", run.balance, F.col("expected_after"),
               F.col("rows_after")),
        _check("every location id kept or mapped", one, locations.select("id").distinct().agg(total).scalar(),
               resolved.agg(total).scalar() + xwalk.agg(total).scalar()),
        _check("facts with unknown location", one, F.lit(0),
               orphan_count(cases, "location_id", locations, "id").select("violations").scalar()),
        _check("repaired facts with unknown location", one, F.lit(0),
               fact_checks(repaired, resolved).select("orphans").scalar()),
        _check("report rows = parsed rows + rejected rows", one, staged.agg(total).scalar(),
               accepted.agg(total).scalar() + spark.table(f"{mart}.case_rejects").agg(total).scalar()),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("ok", F.col("expected") == F.col("actual"))


def run_state_code_update(spark: SparkSession, table: str, dump_folder: str | None = None) -> DataFrame:
    """Expand two-letter US codes in catalog table ``table`` and upsert them by id.

    Writes the standardized rows as JSON lines, replaces the table, and returns
    ``state, rows_before, rows_after`` value counts (NULL state included).
    """
    prepare(spark)
    before = spark.table(table)
    new_table, updates = standardize_codes(before)
    text_dump(updates, dump_folder or run_folder(spark, "state-codes"))
    counts_before = before.groupBy("state").agg(F.count(F.lit(1)).alias("rows_before"))
    # The counts are stored before the table is replaced, since they read the old rows.
    stored_before = run_folder(spark, "state-counts")
    counts_before.write.parquet(stored_before)
    replace_table(spark, new_table, table)
    after = spark.table(table).groupBy(F.col("state").alias("_state")).agg(F.count(F.lit(1)).alias("rows_after"))
    stored = spark.read.parquet(stored_before)
    joined = stored.join(after, F.col("state").eqNullSafe(F.col("_state")), "full")
    return joined.select(F.coalesce(F.col("state"), F.col("_state")).alias("state"),
                         F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                         F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


def run_shared_coordinate_resolution(spark: SparkSession, table: str, crosswalk_table: str) -> DataFrame:
    """Resolve the shared-coordinate candidates of catalog table ``table`` in place.

    Stores the crosswalk of removed to kept ids, removes the losing candidates, then upserts the
    rows corrected by state-code expansion (corrected rows replace rows with the same id), and
    replaces the table. Returns the stored table.
    """
    prepare(spark)
    remaining, xwalk = resolve_candidates(spark.table(table))
    replace_table(spark, xwalk, crosswalk_table)
    corrected, _ = standardize_codes(remaining)
    replace_table(spark, corrected, table)
    return spark.table(table)


def run_profile_mart(spark: SparkSession, root: str, mart: str = "datamart") -> DataFrame:
    """Store the four United States profile tables in ``mart``; returns one row of key and country
    checks per profile. Country is checked against ``mart.locations`` when it exists."""
    prepare(spark)
    ensure_namespace(spark, mart)
    tables = profile_tables(read_table(spark, root, "census_profiles"))
    has_locations = spark.catalog.tableExists(f"{mart}.locations")
    out = None
    for name in PROFILES:
        replace_table(spark, tables[name], f"{mart}.{name}")
        stored = spark.table(f"{mart}.{name}")
        if has_locations:
            checks = profile_checks(stored, spark.table(f"{mart}.locations"))
        else:
            checks = primary_key_report(stored, ["category", "subcategory1", "subcategory2", "label"]).withColumn(
                "country_orphans", F.lit(None).cast("bigint"))
        part = checks.select(F.lit(name).alias("profile"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoal.plans.pipeline")
    parser.add_argument("job", choices=["case-mart", "profiles", "state-codes", "shared-coordinates"])
    parser.add_argument("--root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--mart", default="datamart", help="namespace of the stored tables")
    parser.add_argument("--table", help="location table for state-codes and shared-coordinates")
    parser.add_argument("--crosswalk", help="crosswalk table written by shared-coordinates")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shoal-{args.job}").getOrCreate()
    if args.job == "case-mart":
        result = run_case_pipeline(spark, args.root, args.mart)
    elif args.job == "profiles":
        result = run_profile_mart(spark, args.root, args.mart)
    elif args.job == "state-codes":
        result = run_state_code_update(spark, args.table)
    else:
        result = run_shared_coordinate_resolution(spark, args.table, args.crosswalk)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
