"""Location resolution jobs over the case mart.

* ``resolve_locations`` - one location per coordinate, US state names expanded, a crosswalk
  from every removed id to the kept id.
* ``resolve_shared_coordinates`` - resolve only rows that share a latitude and a longitude with
  other rows, and remove the losers from the full table.
* ``standardize_state_codes`` - expand two-letter US codes and upsert the changed rows by id.
* ``repoint_facts`` - move facts of removed ids to the kept id, then drop the collisions.

Each job returns DataFrames; ``LocationResolution.publish`` stores them (tables replaced through
a staging name, dumps as JSON lines under a run folder).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.states import US_STATE_NAMES, standardize_us_state
from shoal.operators.changes import upsert_by_key
from shoal.operators.quality import orphan_count, primary_key_report
from shoal.operators.resolution import (
    GROUP_KEY,
    LOCATION_COLUMNS,
    apply_patches,
    crosswalk,
    dedup_balance,
    pick_survivors,
    shared_coordinate_candidates,
    with_group_key,
)
from shoal.plans.case_mart import FACT_COLUMNS, MART_CTES_SQL, case_mart, keep_top_facts
from shoal.session import cut_lineage, run_folder
from shoal.sources.sinks import replace_table, text_dump
from shoal.sources.versions import store_run

# Known misspellings in US location rows: (state as written, corrected state, corrected combined_key).
STATE_PATCHES: tuple[tuple[str, str, str | None], ...] = (
    ("D.C.", "District of Columbia", None),
    ("TX (From Diamond Princess)", "Texas", "Diamond Princess, Lackland, Texas, US"),
    ("NE (From Diamond Princess)", "Nebraska", "Diamond Princess, Omaha, Nebraska, US"),
    ("CA (From Diamond Princess)", "California", "Diamond Princess, Travis, California, US"),
)


def standardize_locations(df: DataFrame, unknown: str = "keep") -> DataFrame:
    """Expand US state codes of location rows (see ``standardize_us_state``)."""
    state, country, matched = standardize_us_state(F.col("state"), F.col("country"), unknown)
    out = df.withColumns({"state": state, "country": country, "_matched": matched})
    return out.where(F.col("_matched")).drop("_matched")


@dataclass
class LocationResolution:
    """Everything one resolution run produces."""

    survivors: DataFrame
    resolved: DataFrame
    crosswalk: DataFrame
    balance: DataFrame
    key_report: DataFrame

    def publish(self, spark: SparkSession, table: str, crosswalk_table: str, dump_folder: str) -> None:
        """Store the run: dumps first, then the crosswalk, then the resolved table in place of ``table``."""
        text_dump(self.survivors, f"{dump_folder}/survivors")
        text_dump(self.resolved, f"{dump_folder}/standardized")
        replace_table(spark, self.crosswalk, crosswalk_table)
        replace_table(spark, self.resolved, table)


def resolve(locations: DataFrame, patches: Sequence[tuple[str, str, str | None]] = ()) -> LocationResolution:
    """Resolve a location table (columns as ``LOCATION_COLUMNS``)."""
    keyed = with_group_key(locations)
    survivors_keyed = pick_survivors(keyed, GROUP_KEY)
    survivors = survivors_keyed.select(*LOCATION_COLUMNS)
    resolved = apply_patches(standardize_locations(survivors), patches).select(*LOCATION_COLUMNS)
    return LocationResolution(
        survivors=survivors,
        resolved=resolved,
        crosswalk=crosswalk(keyed, survivors_keyed),
        balance=dedup_balance(locations, resolved),
        key_report=primary_key_report(resolved, ["id"]),
    )


def resolve_locations(spark: SparkSession, root: str, patches: Sequence[tuple[str, str, str | None]] = (),
                      store: str | None = None) -> DataFrame:
    """The resolved location table of the case mart: one row per survivor, states expanded.

    Stored as one change: ``locations`` (the table returned), ``crosswalk``, ``dedup_balance`` and
    ``key_report``. Survivors and resolved rows are also dumped as JSON lines under a run folder.
    """
    locations, _ = case_mart(spark, root, materialize=True)
    run = resolve(locations, patches)
    stored = store_run(spark, "resolve-locations", {
        "locations": run.resolved, "crosswalk": run.crosswalk, "dedup_balance": run.balance,
        "key_report": run.key_report}, store)
    dump = run_folder(spark, "resolution-dump")
    text_dump(run.survivors, f"{dump}/survivors")
    text_dump(stored["locations"], f"{dump}/standardized")
    return stored["locations"]


def location_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every location id removed by resolution with the id kept at its coordinates:
    kept_id, rid_id, latitude, longitude (the removed row's coordinates)."""
    locations, _ = case_mart(spark, root)
    return resolve(locations).crosswalk


def repoint(cases: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Move facts of removed ids to their kept id, keep the top-ranked facts per (location, time)
    and collapse exact copies."""
    mapping = xwalk.select(F.col("rid_id").alias("_rid"), F.col("kept_id").alias("_kept"))
    moved = cases.join(mapping, cases["location_id"] == mapping["_rid"], "left").withColumn(
        "location_id", F.coalesce(F.col("_kept"), F.col("location_id"))).select(*FACT_COLUMNS)
    return keep_top_facts(moved).distinct()


def repaired_mart(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(resolved locations, repaired cases)`` of the case mart under ``root``.

    The case mart is stored first, since resolution and repointing read it several times.
    """
    locations, cases = case_mart(spark, root, materialize=True)
    run = resolve(locations)
    return run.resolved, repoint(cases, run.crosswalk)


def repoint_facts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The case facts after moving removed location ids to the kept ids.

    Stored as ``cases``, with ``fact_checks``: its keys, and facts whose location is unknown.
    """
    resolved, repaired = repaired_mart(spark, root)
    store = store or run_folder(spark, "repoint-facts")
    cases = store_run(spark, "repoint-facts", {"cases": repaired}, store)["cases"]
    store_run(spark, "repoint-facts", {"fact_checks": fact_checks(cases, resolved)}, store)
    return cases


def fact_checks(cases: DataFrame, locations: DataFrame) -> DataFrame:
    """One row: distinct (location, time) keys, rows, and facts whose location is unknown."""
    pk = primary_key_report(cases, ["location_id", "last_update"])
    fk = orphan_count(cases, "location_id", locations, "id")
    return pk.select("distinct_keys", "row_count", fk.select("violations").scalar().alias("orphans"))


def resolve_candidates(locations: DataFrame, patches: Sequence[tuple[str, str, str | None]] = ()) -> tuple[DataFrame, DataFrame]:
    """``(remaining, crosswalk)``: resolve only shared-coordinate candidates; remove losers by id.

    Survivors corrected by ``patches`` (see ``apply_patches``) replace the rows with their ids.
    """
    candidates = shared_coordinate_candidates(locations)
    keyed = candidates.withColumns({"_g_lat": F.col("latitude"), "_g_lon": F.col("longitude"),
                                    "_g_id": F.lit(None).cast("bigint")})
    survivors = pick_survivors(keyed, GROUP_KEY)
    losers = candidates.select("id").join(survivors.select("id"), "id", "left_anti")
    remaining = locations.join(losers, "id", "left_anti").select(*LOCATION_COLUMNS)
    if patches:
        touched = survivors.where(F.col("state").isin([match for match, _, _ in patches]))
        remaining = upsert_by_key(remaining, apply_patches(touched, patches), ["id"])
    return remaining, crosswalk(keyed, survivors)


def resolve_shared_coordinates(spark: SparkSession, root: str, store: str | None = None,
                               patches: Sequence[tuple[str, str, str | None]] = ()) -> DataFrame:
    """Every location row of the case mart that is not a losing shared-coordinate candidate, with
    survivors corrected by ``patches``.

    Stored as ``locations`` with the ``crosswalk`` of removed to kept ids.
    """
    locations, _ = case_mart(spark, root, materialize=True)
    remaining, xwalk = resolve_candidates(locations, patches)
    return store_run(spark, "shared-coordinates", {"locations": remaining, "crosswalk": xwalk}, store)["locations"]


def standardize_codes(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table, updates)``: rows whose state is exactly two characters are standardized (unknown US
    codes dropped from the update), then upserted by id into the table."""
    selected = locations.where(F.length("state") == 2)
    updates = standardize_locations(selected, unknown="drop").select(*LOCATION_COLUMNS)
    return upsert_by_key(locations, updates, ["id"]), updates


def standardize_state_codes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The location table after expanding two-letter US codes and upserting the results.

    Stored as ``locations``, with the rows per state before and after (``states_before``,
    ``states_after``). The standardized rows are also dumped as JSON lines under a run folder.
    """
    locations, _ = case_mart(spark, root, materialize=True)
    table, updates = standardize_codes(locations)
    text_dump(updates, run_folder(spark, "state-codes-dump"))
    return store_run(spark, "state-codes", {
        "locations": table, "states_before": locations.groupBy("state").count(),
        "states_after": table.groupBy("state").count()}, store)["locations"]


# Reference SQL (DuckDB) for the resolution jobs, continuing the mart's CTEs.
_STATE_VALUES_SQL = ", ".join(f"('{code}', '{name}')" for code, name in US_STATE_NAMES.items())

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

RESOLUTION_CTES_SQL = f"""{MART_CTES_SQL},
state_names AS (SELECT * FROM (VALUES {_STATE_VALUES_SQL}) AS m(code, name)),
grouped AS (
  SELECT *, (latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS located
  FROM locations),
keyed AS (
  SELECT *, CASE WHEN located THEN latitude END AS g_lat, CASE WHEN located THEN longitude END AS g_lon,
    CASE WHEN NOT located THEN id END AS g_id,
    CASE WHEN combined_key IS NOT NULL AND fips IS NOT NULL THEN 3 WHEN combined_key IS NOT NULL THEN 2
         WHEN fips IS NULL AND state IS NOT NULL THEN 1 ELSE 0 END AS raw_tier
  FROM grouped),
scored AS (
  SELECT *, CASE raw_tier WHEN 3 THEN fips WHEN 2 THEN length({_TRIM.format('combined_key')})
                          WHEN 1 THEN length({_TRIM.format('state')}) END AS raw_score
  FROM keyed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g_lat, g_lon, g_id ORDER BY
    CASE WHEN raw_score > 0 THEN raw_tier ELSE 0 END DESC, CASE WHEN raw_score > 0 THEN raw_score ELSE 0 END DESC,
    id) AS rn
  FROM scored),
survivors AS (SELECT * FROM ranked WHERE rn = 1),
resolved AS (
  SELECT v.id, v.fips, v.admin2, v.city,
    CASE WHEN coalesce(upper({_TRIM.format('v.country')}) = 'US', false) THEN
      CASE WHEN m.name IS NOT NULL THEN m.name
           WHEN upper({_TRIM.format('v.state')}) = 'US' THEN NULL
           ELSE {_TRIM.format('v.state')} END
    ELSE v.state END AS state,
    CASE WHEN coalesce(upper({_TRIM.format('v.country')}) = 'US', false) THEN 'US' ELSE v.country END AS country,
    v.latitude, v.longitude, v.combined_key
  FROM survivors v LEFT JOIN state_names m ON upper({_TRIM.format('v.state')}) = m.code),
removed AS (SELECT * FROM keyed WHERE id NOT IN (SELECT id FROM survivors)),
crosswalk AS (
  SELECT min(v.id) AS kept_id, r.id AS rid_id
  FROM removed r JOIN survivors v ON r.g_lat IS NOT DISTINCT FROM v.g_lat AND r.g_lon IS NOT DISTINCT FROM v.g_lon
    AND r.g_id IS NOT DISTINCT FROM v.g_id
  GROUP BY r.id),
moved AS (
  SELECT coalesce(x.kept_id, c.location_id) AS location_id, c.last_update, c.confirmed, c.deaths, c.recovered,
    c.active, c.incident_rate, c.case_fatality_ratio
  FROM cases c LEFT JOIN crosswalk x ON c.location_id = x.rid_id),
repaired AS (
  SELECT DISTINCT * EXCLUDE (r) FROM (
    SELECT *, rank() OVER (PARTITION BY location_id, last_update
      ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) AS r
    FROM moved) WHERE r = 1)"""

LOCATION_CROSSWALK_SQL = f"""WITH {RESOLUTION_CTES_SQL},
pairs AS (
  SELECT r.id AS rid_id, min(struct_pack(k := v.id, la := r.latitude, lo := r.longitude)) AS m
  FROM removed r JOIN survivors v ON r.g_lat IS NOT DISTINCT FROM v.g_lat AND r.g_lon IS NOT DISTINCT FROM v.g_lon
    AND r.g_id IS NOT DISTINCT FROM v.g_id
  GROUP BY r.id)
SELECT m.k AS kept_id, rid_id, m.la AS latitude, m.lo AS longitude FROM pairs"""

RESOLVE_LOCATIONS_SQL = f"""WITH {RESOLUTION_CTES_SQL}
SELECT id, fips, admin2, city, state, country, latitude, longitude, combined_key FROM resolved"""

REPOINT_FACTS_SQL = f"""WITH {RESOLUTION_CTES_SQL}
SELECT location_id, last_update, confirmed, deaths, recovered, active, incident_rate, case_fatality_ratio
FROM repaired"""

RESOLVE_SHARED_COORDINATES_SQL = f"""WITH {MART_CTES_SQL},
base AS (SELECT * FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude <> 0 AND longitude <> 0),
candidates AS (
  SELECT * FROM base b
  WHERE EXISTS (SELECT 1 FROM locations o WHERE o.latitude = b.latitude AND o.id <> b.id)
    AND EXISTS (SELECT 1 FROM locations o WHERE o.longitude = b.longitude AND o.id <> b.id)),
scored AS (
  SELECT *, CASE WHEN combined_key IS NOT NULL AND fips IS NOT NULL THEN 3 WHEN combined_key IS NOT NULL THEN 2
                 WHEN fips IS NULL AND state IS NOT NULL THEN 1 ELSE 0 END AS raw_tier,
    CASE WHEN combined_key IS NOT NULL AND fips IS NOT NULL THEN fips
         WHEN combined_key IS NOT NULL THEN length({_TRIM.format('combined_key')})
         WHEN fips IS NULL AND state IS NOT NULL THEN length({_TRIM.format('state')}) END AS raw_score
  FROM candidates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY
    CASE WHEN raw_score > 0 THEN raw_tier ELSE 0 END DESC, CASE WHEN raw_score > 0 THEN raw_score ELSE 0 END DESC,
    id) AS rn
  FROM scored),
losers AS (SELECT id FROM candidates WHERE id NOT IN (SELECT id FROM ranked WHERE rn = 1))
SELECT id, fips, admin2, city, state, country, latitude, longitude, combined_key FROM locations
WHERE id NOT IN (SELECT id FROM losers)"""

STANDARDIZE_STATE_CODES_SQL = f"""WITH {MART_CTES_SQL},
state_names AS (SELECT * FROM (VALUES {_STATE_VALUES_SQL}) AS m(code, name)),
selected AS (SELECT * FROM locations WHERE length(state) = 2),
updates AS (
  SELECT l.id, l.fips, l.admin2, l.city,
    CASE WHEN coalesce(upper({_TRIM.format('l.country')}) = 'US', false) THEN
      CASE WHEN m.name IS NOT NULL THEN m.name WHEN upper({_TRIM.format('l.state')}) = 'US' THEN NULL END
    ELSE l.state END AS state,
    CASE WHEN coalesce(upper({_TRIM.format('l.country')}) = 'US', false) THEN 'US' ELSE l.country END AS country,
    l.latitude, l.longitude, l.combined_key
  FROM selected l LEFT JOIN state_names m ON upper({_TRIM.format('l.state')}) = m.code
  WHERE NOT coalesce(upper({_TRIM.format('l.country')}) = 'US', false)
     OR m.name IS NOT NULL OR upper({_TRIM.format('l.state')}) = 'US')
SELECT * FROM locations WHERE id NOT IN (SELECT id FROM updates)
UNION ALL
SELECT * FROM updates"""


def resolution_balance(spark: SparkSession, root: str) -> DataFrame:
    """One row showing that resolution removed only duplicates: rows before, removed, rows after
    and the expected rows after (distinct located coordinate pairs plus unlocated rows)."""
    locations, _ = case_mart(spark, root)
    return resolve(locations).balance


def mart_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the case mart and the repaired mart: ``table, distinct_keys, row_count,
    orphans`` (facts whose location id is not a location)."""
    locations, cases = case_mart(spark, root, materialize=True)
    run = resolve(locations)
    repaired = cut_lineage(repoint(cases, run.crosswalk))

    def row(name: str, facts: DataFrame, locs: DataFrame) -> DataFrame:
        return fact_checks(facts, locs).select(F.lit(name).alias("table"), "*")

    loc = primary_key_report(locations, ["id"]).select(F.lit("locations").alias("table"), "*",
                                                       F.lit(None).cast("bigint").alias("orphans"))
    res = primary_key_report(run.resolved, ["id"]).select(F.lit("resolved_locations").alias("table"), "*",
                                                          F.lit(None).cast("bigint").alias("orphans"))
    return (loc.unionByName(res).unionByName(row("cases", cases, locations))
            .unionByName(row("repaired_cases", repaired, run.resolved)))
